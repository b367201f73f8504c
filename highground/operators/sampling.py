"""Deterministic fixed-size sampling per group, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions.sql import named_exprs
from highground.operators.cell_sets import build_cell_set, filter_by_cell_set
from highground.operators.staging import (
    can_broadcast,
    row_size_expr,
    stage,
    stage_and_measure,
)

# Hash buckets per sampled row. The second scan keeps about 1 / BUCKETS_PER_DRAW of the rows.
BUCKETS_PER_DRAW = 32
# Bucket counts packed into one row by the first scan, so even small groups benefit from map-side aggregation.
BUCKETS_PER_PAGE = 64
# If the selected buckets are too large to broadcast, the second scan filters on this many low hash bits, which
# caps its bitmap at 32 MiB for any number of groups. The subsequent join removes the few false positives.
FOLDED_BITS = 27


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group without replacement, adding the group size as ``group_rows``.

    Uses systematic sampling: rows are ordered by a hash of their values and selected at even intervals
    from a random start. Every row, including each duplicate, has the same selection probability. To
    avoid a full sort, one scan counts rows per hash bucket to find the buckets that contain sampled
    positions, and a second scan fetches only the rows in those buckets.
    """
    if sample_size < 1:
        raise ValueError(f"the size of a sample must be positive, not {sample_size}")
    columns = df.columns
    join_keys = [group_col, "_bucket"]
    hashed_df = df.selectExpr(
        "*", f"xxhash64({seed}, {', '.join(columns)}) AS _hash"
    ).selectExpr("*", f"pmod(_hash, {sample_size * BUCKETS_PER_DRAW}) AS _bucket")

    def draw_count_expr(offset: str, count: str) -> str:
        """Build an expression for the number of rows sampled from the ``count`` rows starting at ``offset``."""
        start = f"pmod(xxhash64({seed}, {group_col}), group_rows)"
        target_size = f"least(group_rows, {sample_size})"
        cumulative_draws = [
            f"(({position}) * {target_size} + {start}) DIV group_rows"
            for position in (offset, f"{offset} + {count}")
        ]
        return f"CAST({cumulative_draws[1]} - {cumulative_draws[0]} AS INT)"

    buckets = _count_bucket_rows(hashed_df, group_col).filter(
        f"{draw_count_expr('_offset', '_rows')} > 0"
    )
    buckets, metrics = stage_and_measure(buckets, size=f"sum({row_size_expr(buckets)})")
    if can_broadcast(df, metrics["size"]):
        buckets = buckets.hint("broadcast")
        candidates = hashed_df.join(buckets, join_keys, "left_semi")
    else:
        bitmap_key = f"xxhash64({group_col}, _bucket) & {2**FOLDED_BITS - 1}"
        candidates = filter_by_cell_set(
            hashed_df, build_cell_set(buckets, bitmap_key), bitmap_key
        )
    candidates = stage(
        candidates.groupBy(*hashed_df.columns)
        .agg(*named_exprs(_copies="count(*)"))
        .join(buckets, join_keys)
    )

    # Only buckets with more than one distinct row need sorting.
    window_spec = (
        f"PARTITION BY _bucket, {group_col} ORDER BY _hash, {', '.join(columns)}"
    )
    singleton_rows = candidates.filter("_copies = _rows").selectExpr(
        "*", "0L AS _before"
    )
    colliding_rows = candidates.filter("_copies < _rows").selectExpr(
        "*", f"sum(_copies) OVER ({window_spec}) - _copies AS _before"
    )
    return (
        singleton_rows.unionByName(colliding_rows)
        .selectExpr("*", f"{draw_count_expr('_offset + _before', '_copies')} AS _draws")
        .selectExpr(*columns, "explode(array_repeat(group_rows, _draws)) AS group_rows")
    )


def _count_bucket_rows(hashed_df: DataFrame, group_col: str) -> DataFrame:
    """Return each ``_bucket`` of a group with its row count ``_rows``, starting ``_offset`` and total ``group_rows``."""
    slot_counts = ", ".join(
        f"sum(IF(_slot = {slot}, 1L, 0L))" for slot in range(BUCKETS_PER_PAGE)
    )
    return (
        hashed_df.selectExpr(
            group_col,
            f"_bucket DIV {BUCKETS_PER_PAGE} AS _page",
            f"_bucket % {BUCKETS_PER_PAGE} AS _slot",
        )
        .groupBy(group_col, "_page")
        .agg(*named_exprs(_counts=f"array({slot_counts})"))
        .repartition(group_col)
        .selectExpr(group_col, "_page", "posexplode(_counts) AS (_slot, _rows)")
        .filter("_rows > 0")
        .selectExpr(
            group_col, f"_page * {BUCKETS_PER_PAGE} + _slot AS _bucket", "_rows"
        )
        .selectExpr(
            "*",
            f"sum(_rows) OVER (PARTITION BY {group_col} ORDER BY _bucket) - _rows AS _offset",
            f"sum(_rows) OVER (PARTITION BY {group_col}) AS group_rows",
        )
    )
