"""Shard documents along a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in all of those columns, so each file covers a narrow range of each.
A filter on any one column can then skip most files, whereas a plain sort only helps filters on its leading column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highground.llm.ordering import compute_range_partitions
from highground.operators.staging import get_shuffle_partitions

KEY_BITS = 63
MIN_TIEBREAK_BITS = 16


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of points with ``bits``-bit coordinates, following Skilling (2004)."""
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the index's Gray code.
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
    size: str = "octet_length(text)",
) -> DataFrame:
    """Sort rows by Hilbert index and split them into ``num_shards`` shards whose row counts differ by at most one.

    Each dimension may have any orderable type and is bucketed into ``2 ** bits`` quantiles, with nulls first.
    Rows in the same cell are ordered by a hash of ``doc_id``, which spreads a skewed cell over many tasks, and
    then by ``doc_id`` and ``text``. Null ids, null texts and duplicate rows all get a slot. With fewer rows than
    shards, some shards stay empty. Other columns pass through unless they share a name with an output column.

    ``size`` estimates a row's size in bytes, to balance tasks even when long texts cluster on the curve. It
    doesn't affect the result, and passing a precomputed length column avoids a scan of the texts.

    Returns:
        The input rows with ``curve_index``, ``shard`` and ``slot`` (position in the shard). The last two are 0-based.
    """
    tiebreak_bits = KEY_BITS - bits * len(dimensions)
    if (
        num_shards < 1
        or bits < 1
        or not dimensions
        or tiebreak_bits < MIN_TIEBREAK_BITS
    ):
        raise ValueError(
            f"give at least one shard, and dimensions of 1 to {KEY_BITS - MIN_TIEBREAK_BITS} bits in all"
        )

    @F.pandas_udf("bigint")
    def hilbert_index_udf(*levels: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(levels, bits))

    curve_index = hilbert_index_udf(
        *(_quantile_level(documents, F.col(name), 1 << bits) for name in dimensions)
    )
    sort_key = F.shiftleft("curve_index", tiebreak_bits) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - tiebreak_bits
    )
    indexed_df = documents.withColumn("curve_index", curve_index)
    partitions = compute_range_partitions(
        indexed_df,
        sort_key,
        get_shuffle_partitions(documents),
        weight=f"least(greatest({size}, 1), {2**31})",
    )

    # Until the last two steps, `shard` holds the range partition id and `slot` the global row index.
    partitioned_df = indexed_df.withColumn(
        "shard", partitions.number_of(sort_key)
    ).repartitionById(partitions.count, "shard")
    row_number = F.row_number().over(
        Window.partitionBy("shard").orderBy(sort_key, "doc_id", "text")
    )
    total_rows = max(partitions.n_rows, 1)
    return (
        partitioned_df.withColumn(
            "slot", partitions.start_of(F.col("shard")) + row_number - 1
        )
        .withColumn(
            "shard", F.expr(f"CAST(slot * {num_shards} DIV {total_rows}L AS INT)")
        )
        .withColumn(
            "slot",
            F.expr(
                f"slot - (shard * {total_rows}L + {num_shards - 1}) DIV {num_shards}"
            ),
        )
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def compute_file_stats(shards_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the ``shard``, ``n_rows`` and per-dimension ``min`` and ``max`` of each written ``file``."""
    min_max_cols = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    by_file = shards_df.groupBy(
        shards_df.metadataColumn("_metadata").file_path.alias("file"), "shard"
    )
    return by_file.agg(F.count("*").alias("n_rows"), *min_max_cols)


def _quantile_level(documents: DataFrame, value: Column, num_levels: int) -> Column:
    """Map a value to the quantile level at the midpoint of the range partition that contains it."""
    partitions = compute_range_partitions(documents, value, num_levels)
    ends = [*partitions.rows_before[1:], partitions.n_rows]
    midpoints = [
        (start + end) * num_levels // (2 * partitions.n_rows)
        for start, end in zip(partitions.rows_before, ends)
    ]
    return F.get(F.lit(midpoints).cast("array<int>"), partitions.number_of(value))
