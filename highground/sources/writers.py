"""Job output writers. The file writers overwrite existing output and return a DataFrame that reads it back."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from highground.sources import schemas
from highground.sources.readers import InputTables
from highground.sources.workspace import scratch_folder

# For files that are read only once: lightweight compression and no dictionary encoding.
_FAST_ORC_OPTIONS = {"compression": "snappy", "orc.dictionary.key.threshold": "0"}


def write_orc(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite everything under ``path`` with ORC files, partitioned by the ``partition_by`` columns."""
    return _overwrite(df, path, "orc", partition_by)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`write_orc`, but write Parquet."""
    return _overwrite(df, path, "parquet", partition_by)


def _overwrite(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str]
) -> DataFrame:
    df.write.save(
        path,
        file_format,
        "overwrite",
        list(partition_by) or None,
        partitionOverwriteMode="static",
    )
    return df.sparkSession.read.load(path, file_format, df.schema)


def save_bucketed(
    df: DataFrame, table_name: str, path: str, key: str, num_buckets: int
) -> None:
    """Save a Parquet catalog table, bucketed and sorted by ``key`` so that joins avoid a shuffle.

    Rebalancing first produces one file per bucket instead of one per task and bucket, while still
    letting several tasks write a bucket that contains a hot key.
    """
    writer = (
        df.hint("rebalance", num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)


@contextmanager
def map_as_orc(tables: InputTables) -> Iterator[str]:
    """The path of the map as ORC: the folder's ``map_elements.orc``, or else a temporary copy.

    The copy has every element, but only the columns that the evacuation job reads.
    """
    if tables.map_format == "orc":
        yield tables.path("map_elements", "orc")
        return
    with scratch_folder(tables.spark, "map") as temp_dir:
        elements_df = tables.elements.select(
            *StructType.fromDDL(schemas.JOB_ELEMENT_SCHEMA).names
        )
        elements_df.write.options(**_FAST_ORC_OPTIONS).orc(
            f"{temp_dir}/map_elements.orc"
        )
        yield f"{temp_dir}/map_elements.orc"
