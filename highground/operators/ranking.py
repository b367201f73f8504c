"""Per-key ranking and running totals that scale to skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from highground.functions.sql import named_exprs


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, sorted by ``order_by``, with a 1-based ``rank`` column.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``k`` rows for a hot key.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS rank").filter(
        f"rank <= {k}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``."""
    return top_k_per_key(df, keys, order_by, 1).drop("rank")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: Sequence[str],
    value: str,
) -> DataFrame:
    """Add ``before``, the running total of ``value`` per key, excluding the current row.

    Rows are sorted by ``bucket_cols``, then by ``order_by``. Each bucket is summed independently and
    only the bucket totals are combined, so a key can have far more rows than fit in one task.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    per_key = f"PARTITION BY {', '.join(keys)}"
    per_bucket = f"PARTITION BY {', '.join([*keys, *bucket_cols])}"
    offsets = (
        df.groupBy(*keys, *bucket_cols)
        .agg(*named_exprs(_amount=f"sum({value})"))
        .selectExpr(
            *keys,
            *bucket_cols,
            f"coalesce(sum(_amount) OVER ({per_key} ORDER BY {', '.join(bucket_cols)} {preceding_frame}), 0) AS _offset",
        )
    )
    return df.join(offsets, [*keys, *bucket_cols]).selectExpr(
        "* EXCEPT (_offset)",
        f"_offset + coalesce(sum({value}) OVER ({per_bucket} ORDER BY {', '.join(order_by)} {preceding_frame}), 0) AS before",
    )
