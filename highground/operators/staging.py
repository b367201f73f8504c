"""Helpers for materializing intermediate DataFrames on shared storage and collecting metrics during the write.

Checkpoints survive executor loss and truncate the lineage of iterative jobs. Metrics are observed during
the write, so they need no extra scan, and tables get a broadcast hint only after a size check.
Staged joins use skew join optimization unless the session disables it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from highground.functions.sql import named_exprs
from highground.session import SKEW_JOIN_CONF, with_defaults
from highground.sources.workspace import (
    new_temp_path,
    scratch_folder,
    get_shared_folder,
)

BROADCAST_LIMIT_KEY = "spark.highground.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
FIELD_BYTES = 8
TASK_ROWS_KEY = "spark.highground.taskRows"
DEFAULT_TASK_ROWS = 500_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Use small input splits: a point takes about 4 bytes on disk but 100 bytes in a shuffle buffer.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    with with_defaults(rows.sparkSession, SKEW_JOIN_CONF):
        return rows.checkpoint()


def stage_and_measure(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also return the value of each aggregate over all rows."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, *named_exprs(**aggregates)))
    return staged_df, observation.get


def stage_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`stage`, but materialize to Parquet to allow column pruning and predicate pushdown.

    A checkpoint also inherits the optimizer's size estimate, which is squared by each self-join in a loop until
    query planning alone takes minutes. Parquet files report their actual size.
    """
    return _materialize_to_parquet(rows, new_temp_path(rows.sparkSession, "stage"))


class StagingScope(AbstractContextManager):
    """Context manager that deletes its staged tables on exit. DataFrames used after exit must not depend on them."""

    def __init__(self) -> None:
        self._tables: dict[str, ExitStack] = {}

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Like :func:`stage_as_table`. Any previous table of this name is dropped after the write, so ``rows`` may read it."""
        with ExitStack() as cleanup:
            folder = cleanup.enter_context(scratch_folder(rows.sparkSession, name))
            staged_df = _materialize_to_parquet(rows, f"{folder}/rows")
            self.drop(name)
            self._tables[name] = cleanup.pop_all()
        return staged_df

    def stage_and_measure(
        self, name: str, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`stage`, but also return the value of each aggregate over all rows."""
        observation = Observation()
        return (
            self.stage(name, rows.observe(observation, *named_exprs(**aggregates))),
            observation.get,
        )

    def drop(self, name: str) -> None:
        """Drop the named table if it exists."""
        if name in self._tables:
            self._tables.pop(name).close()

    def __exit__(self, *exc_info: object) -> None:
        for name in list(self._tables):
            self.drop(name)


class ResultCollector:
    """Appends each iteration's output to one Parquet directory, avoiding an ever-growing union plan."""

    def __init__(self, spark: SparkSession, schema: str) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._folder = new_temp_path(spark, "stage")

    def add(self, rows: DataFrame) -> None:
        """Eagerly append ``rows``, keeping only the columns in the schema."""
        rows.select(self._schema.names).write.parquet(self._folder, mode="append")

    def read(self) -> DataFrame:
        """Return all appended rows. :meth:`add` must have been called at least once."""
        return self._spark.read.schema(self._schema).parquet(self._folder)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with with_defaults(rows.sparkSession, SKEW_JOIN_CONF):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_size_expr(rows: DataFrame) -> str:
    """Build an expression that estimates row size in bytes for numeric, string, binary, array and struct columns."""
    return " + ".join(
        _value_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    terms = [f"{FIELD_BYTES}L"]
    if isinstance(data_type, (StringType, BinaryType)):
        terms.append(f"coalesce(octet_length({value_expr}), 0)")
    elif isinstance(data_type, StructType):
        terms += [
            _value_size_expr(f"{value_expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        terms.append(f"{FIELD_BYTES}L * coalesce(array_size({value_expr}), 0)")
    elif isinstance(data_type, ArrayType):
        element_size = _value_size_expr("item", data_type.elementType)
        terms.append(
            f"coalesce(aggregate({value_expr}, 0L, (so_far, item) -> so_far + {element_size}), 0)"
        )
    return " + ".join(terms)


def can_broadcast(rows: DataFrame, size_bytes: int | None) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold. ``None`` denotes an empty table."""
    threshold = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    return (size_bytes or 0) <= int(threshold)


def broadcast_if_small(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if ``size_bytes``, an upper bound on the table's size, is within the threshold."""
    return rows.hint("broadcast") if can_broadcast(rows, size_bytes) else rows


def prepare_lookup(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Prepare the smaller side of a join whose other side may have skewed keys.

    A small table is broadcast to avoid shuffling the other side. A large one uses a shuffle join, where
    adaptive query execution (AQE) splits skewed partitions. AQE cannot do that if an aggregate shares the
    join's stage, which the checkpoint prevents. If ``at_most``, a known upper bound in bytes, is within the
    broadcast threshold, checkpointing and size measurement are skipped.
    """
    if at_most is not None and can_broadcast(rows, at_most):
        return rows.hint("broadcast")
    staged_df, metrics = stage_and_measure(rows, size=f"sum({row_size_expr(rows)})")
    return broadcast_if_small(staged_df, metrics["size"])


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages that are compute-heavy relative to their input size."""
    return int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def tasks_for(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Temporarily raise parallelism so that ``rows`` rows fit in memory across the tasks run in the ``with`` block.

    Increases the shuffle partition count if it is too low, and uses small input splits unless the session sets a size.
    """
    required_partitions = math.ceil(
        (rows or 0) / int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
    )
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    settings = dict(_SMALL_SPLIT_CONF)
    with ExitStack() as cleanup:
        if required_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
            settings[_SHUFFLE_PARTITIONS_KEY] = str(required_partitions)
            if original_partitions is not None:
                cleanup.callback(
                    spark.conf.set, _SHUFFLE_PARTITIONS_KEY, original_partitions
                )
                spark.conf.set(_SHUFFLE_PARTITIONS_KEY, required_partitions)
        with with_defaults(spark, settings):
            yield
