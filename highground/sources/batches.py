"""Content-based batch IDs, used to distinguish already processed batches from new data."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType

from highground.functions.sql import named_exprs, utc_date
from highground.session import with_defaults
from highground.sources.workspace import scratch_folder

# Row hashes are summed in chunks of this many bits, so the sums cannot overflow below four trillion rows.
HASH_PART_BITS = 21
_HASH_SUM_EXPRS = {
    f"part_{n}": f"sum(shiftright(row_hash, {n * HASH_PART_BITS}) & {2**HASH_PART_BITS - 1})"
    for n in range(3)
}
# Concurrent writers let a task write each quarter's partition without sorting. Above this limit it falls back to a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def compute_fingerprint(rows: DataFrame) -> str:
    """Compute an order-independent fingerprint of the rows. Duplicate rows affect the result."""
    return _digest_hash_sums(
        rows.selectExpr(_row_hash_expr(rows))
        .agg(*named_exprs(rows="count(*)", **_HASH_SUM_EXPRS))
        .first()
    )


@contextmanager
def quarterly_batches(
    rows: DataFrame, time: str
) -> Iterator[list[tuple[str, DataFrame]]]:
    """Partition the rows by the UTC quarter of the ``time`` column and yield a list of ``(batch_id, df)`` pairs.

    The DataFrames are valid only inside the ``with`` block. The input is scanned once, regardless of how many
    quarters it spans. Each batch ID ends with the batch's fingerprint (see :func:`compute_fingerprint`).
    """
    spark = rows.sparkSession
    date_expr = utc_date(time)
    with_quarter = rows.selectExpr(
        "*", f"concat(year({date_expr}), '-Q', quarter({date_expr})) AS quarter"
    )
    with scratch_folder(spark, "quarters") as temp_dir:
        with with_defaults(spark, _CONCURRENT_WRITERS_CONF):
            with_quarter.write.partitionBy("quarter").parquet(f"{temp_dir}/rows")
        partitioned = spark.read.schema(with_quarter.schema).parquet(f"{temp_dir}/rows")
        quarter_sums = (
            partitioned.selectExpr("quarter", _row_hash_expr(rows))
            .groupBy("quarter")
            .agg(*named_exprs(rows="count(*)", **_HASH_SUM_EXPRS))
        )
        yield [
            (
                f"{quarter}-{_digest_hash_sums(hash_sums)}",
                partitioned.filter(partitioned.quarter == quarter).drop("quarter"),
            )
            for quarter, *hash_sums in sorted(quarter_sums.collect())
        ]


def _row_hash_expr(rows: DataFrame) -> str:
    """Build the SQL expression for ``row_hash``.

    Spark's hash skips nulls and rejects maps, so add a null flag per column and hash maps as sorted entries.
    """
    value_exprs = [
        (
            f"array_sort(map_entries(`{field.name}`))"
            if isinstance(field.dataType, MapType)
            else f"`{field.name}`"
        )
        for field in rows.schema
    ]
    null_flags = [f"`{name}` IS NULL" for name in rows.columns]
    return f"xxhash64({', '.join(value_exprs + null_flags)}) AS row_hash"


def _digest_hash_sums(hash_sums: Iterable[int | None]) -> str:
    return hashlib.sha256(repr(list(hash_sums)).encode()).hexdigest()[:20]
