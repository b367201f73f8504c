"""Global ordering for tables of any size: range-partition the rows so that each task sorts one partition."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from highground.functions.sql import named_exprs
from highground.operators.staging import (
    StagingScope,
    prepare_lookup,
    get_shuffle_partitions,
)


@dataclass(frozen=True)
class RangePartitions:
    """Contiguous range partitions over one column, with nulls first.

    Attributes:
        kind: Data type of the column.
        firsts: Inclusive lower bound of each partition.
        rows_before, weight_before: Cumulative row count and weight preceding each partition.
        n_rows: Total row count.
    """

    kind: DataType
    firsts: list[Any]
    rows_before: list[int]
    weight_before: list[int]
    n_rows: int

    @property
    def count(self) -> int:
        """The number of partitions. An empty table has one."""
        return max(len(self.firsts), 1)

    def number_of(self, value: Column) -> Column:
        """Return the zero-based index of the partition containing ``value``, using binary search."""
        lower_bounds = self._firsts()
        steps = F.lit([1 << bit for bit in reversed(range(self.count.bit_length()))])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda index, step: F.when(
                F.get(lower_bounds, index + step) <= value, index + step
            ).otherwise(index),
        )

    def first_of(self, partition_index: Column) -> Column:
        """Return the lower bound of a partition."""
        return F.get(self._firsts(), partition_index)

    def start_of(self, partition_index: Column) -> Column:
        """Return the zero-based global offset of a partition's first row."""
        return F.get(F.lit(self.rows_before).cast("array<bigint>"), partition_index)

    def _firsts(self) -> Column:
        return F.lit(self.firsts).cast(ArrayType(self.kind))


def compute_range_partitions(
    df: DataFrame, sort_key: Column, max_partitions: int, weight: str = "1L"
) -> RangePartitions:
    """Split ``sort_key`` into at most ``max_partitions`` ascending ranges of roughly equal positive ``weight``.

    Equal keys share a partition. Boundaries are exact, so they don't depend on how the input is partitioned.
    """
    sum_exprs = named_exprs(weight="sum(weight)", n="sum(n)")

    def exclusive_prefix_sums(window: str, suffix: str) -> list[str]:
        return [
            f"sum({column}) OVER ({window}) - {column} AS {column}_{suffix}"
            for column in ("weight", "n")
        ]

    key_totals = (
        df.select(sort_key.alias("value"), *named_exprs(weight=weight, n="1L"))
        .groupBy("value")
        .agg(*sum_exprs)
    )
    with StagingScope() as scope:
        partitioned = scope.stage(
            "values",
            key_totals.repartitionByRange("value").withColumn(
                "part", F.spark_partition_id()
            ),
        )
        # One row per Spark partition, which bounds the size of the unpartitioned windows and the broadcast.
        partition_totals = partitioned.groupBy("part").agg(*sum_exprs)
        partition_totals = partition_totals.selectExpr(
            "part",
            *exclusive_prefix_sums("ORDER BY part", "ahead"),
            "sum(weight) OVER () AS total",
        )
        boundaries = (
            partitioned.join(
                prepare_lookup(
                    partition_totals, at_most=32 * get_shuffle_partitions(df)
                ),
                "part",
            )
            .selectExpr(
                "*",
                *exclusive_prefix_sums("PARTITION BY part ORDER BY value", "within"),
            )
            .selectExpr(
                "*",
                "weight_ahead + weight_within AS weight_before",
                "n_ahead + n_within AS start",
            )
            .groupBy(
                *named_exprs(
                    run=f"CAST(weight_before AS DECIMAL(20)) * {max_partitions} DIV total"
                )
            )
            .agg(
                *named_exprs(
                    first="min_by(value, start)",
                    start="min(start)",
                    before="min(weight_before)",
                    n="sum(n)",
                )
            )
            .collect()
        )
    lower_bounds, row_offsets, weight_offsets, row_counts = (
        [row[field] for row in sorted(boundaries)]
        for field in ("first", "start", "before", "n")
    )
    return RangePartitions(
        key_totals.schema["value"].dataType,
        lower_bounds,
        row_offsets,
        weight_offsets,
        sum(row_counts),
    )
