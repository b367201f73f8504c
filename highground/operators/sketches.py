"""Approximate aggregations using mergeable sketches, which need one scan and shuffle summaries instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from highground.functions.rise import is_wet
from highground.functions.sql import double, named_exprs
from highground.operators.areas import build_area_index, join_to_areas
from highground.operators.flooding import assign_points_to_cells
from highground.operators.terrain import IS_LAND


def estimate_tile_quantiles(points: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of land elevation per tile, without interpolation."""
    quantiles_expr = f"approx_percentile(elevation, array(0.05D, 0.5D, 0.95D), {math.ceil(1 / rank_error)})"
    return (
        points.filter(IS_LAND)
        .groupBy("tile")
        .agg(*named_exprs(points="count(*)", heights=quantiles_expr))
        .selectExpr(
            "tile",
            "points",
            "heights[0] AS p05",
            "heights[1] AS p50",
            "heights[2] AS p95",
        )
    )


def estimate_area_cell_counts(
    points: DataFrame, areas: DataFrame, rise: int, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct land and flooded land cells per area with HyperLogLog (about 0.8% error at 14 bits)."""

    def approx_distinct_expr(cell_expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({cell_expr}, {precision_bits}))"

    flooded_cell_expr = f"IF({is_wet(rise, 'elevation')}, cell, NULL)"
    return (
        join_to_areas(
            assign_points_to_cells(points.filter(IS_LAND)), build_area_index(areas)
        )
        .groupBy("area_id")
        .agg(
            *named_exprs(
                land_cells=approx_distinct_expr("cell"),
                flooded_cells=approx_distinct_expr(flooded_cell_expr),
            )
        )
    )


def find_frequent_names(elements: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every settlement name with a relative frequency of at least ``min_support``, and none below half of it.

    A frequent-items sketch that tracks ``m`` names has an error below ``3.5 / m`` of the row count. The sketch is
    sized to keep that under a quarter of ``min_support``, so a threshold at three quarters cannot misclassify a name.
    """
    threshold = 0.75 * min_support
    max_items_tracked = math.ceil(16 / min_support)
    return (
        elements.filter(
            "type = 'node' AND tags['place'] IS NOT NULL AND tags['name'] IS NOT NULL"
        )
        .agg(
            *named_exprs(
                settlements="count(*)",
                top=f"approx_top_k(tags['name'], {math.ceil(2 / min_support)}, {max_items_tracked})",
            )
        )
        .selectExpr("settlements", "inline(top) AS (name, occurrences)")
        .filter(f"occurrences >= settlements * {double(threshold)}")
        .drop("settlements")
    )
