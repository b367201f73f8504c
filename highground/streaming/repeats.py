"""Skew-resistant stream deduplication for arbitrarily late duplicates.

Streaming ``dropDuplicates`` shuffles every copy of a key to one task. Aggregates are partially computed
before the shuffle, so these helpers track the first and last batch timestamp of each key instead. In
update mode, a key is emitted by every batch that contains it, and it is new if the two timestamps are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions.sql import named_exprs

# In a streaming query, this is constant within a micro-batch and stable across retries.
BATCH_TIME_EXPR = "current_timestamp() AS batch_time"


def build_single_batch_time_expr(condition: str = "true") -> str:
    """Build an aggregate that returns ``batch_time`` if exactly one batch has matching rows, and null otherwise."""
    min_expr, max_expr = (
        f"{agg_func}(IF({condition}, batch_time, NULL))" for agg_func in ("min", "max")
    )
    return f"IF({min_expr} = {max_expr}, {min_expr}, NULL)"


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode."""
    return (
        df.selectExpr("*", BATCH_TIME_EXPR)
        .groupBy(*df.columns)
        .agg(*named_exprs(only_batch=build_single_batch_time_expr()))
        .filter("only_batch IS NOT NULL")
        .drop("only_batch")
    )
