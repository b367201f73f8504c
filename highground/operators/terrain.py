"""Terrain statistics and data quality metrics computed from elevation points.

Points can be heavily skewed towards one tile or cell, so each operator starts with an aggregation
that is partially computed before the shuffle. Window functions only run on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from highground.functions import hexgrid
from highground.functions.rise import is_dry, is_wet
from highground.functions.sql import named_exprs
from highground.operators.flooding import (
    CELL_FLOOR_EXPR,
    assign_points_to_cells,
    with_cell_aggregates,
)
from highground.operators.grids import FLAT_GRID, HAS_COORDINATES
from highground.operators.ranking import first_per_key
from highground.operators.staging import (
    prepare_lookup,
    get_shuffle_partitions,
    stage,
    stage_and_measure,
    tasks_for,
)
from highground.operators.tiling import repartition_by_tile

# Sentinel value for a missing measurement.
NO_DATA = -9999
IS_MEASURED = f"elevation != {NO_DATA}"
IS_LAND = f"surface = 'land' AND {IS_MEASURED}"
# Slices are hash-partitioned, so the load is only balanced if each task gets many of them.
SLICES_PER_TASK = 16


def find_lowest_points(points: DataFrame) -> DataFrame:
    """Return the full row of the lowest point in each ``cell``, breaking ties by earliest delivery."""
    cell_points_df = assign_points_to_cells(points.filter("elevation IS NOT NULL"))
    return first_per_key(
        cell_points_df, ["cell"], ["elevation", "delivered_at", "lat", "lon"]
    )


def compute_heights_above_floor(points: DataFrame, rise: int) -> DataFrame:
    """Compute per-tile statistics of point heights above their cell floors."""
    return (
        assign_points_to_cells(points.filter("elevation IS NOT NULL"))
        .groupBy("cell", "tile")
        .agg(
            *named_exprs(
                points="count(*)",
                total="sum(elevation)",
                lowest="min(elevation)",
                highest="max(elevation)",
                dry=f"count_if({is_dry(rise, 'elevation')})",
            )
        )
        .selectExpr(
            "*", "CAST(min(lowest) OVER (PARTITION BY cell) AS BIGINT) AS cell_floor"
        )
        .groupBy("tile")
        .agg(
            *named_exprs(
                points="sum(points)",
                mean_height="sum(total - points * cell_floor) / sum(points)",
                max_height="max(highest - cell_floor)",
                dry_in_flooded_cell=f"sum(IF({is_wet(rise)}, dry, 0))",
            )
        )
    )


def compute_min_elevation_by_name(places: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the minimum elevation per place name, ignoring places whose cell has no points."""
    return (
        with_cell_aggregates(
            places, points, cell_floor=CELL_FLOOR_EXPR, samples="count(*)"
        )
        .filter("samples IS NOT NULL")
        .groupBy("name")
        .agg(*named_exprs(places="count(*)", lowest_elevation="min(cell_floor)"))
    )


def compute_tile_quality(points: DataFrame) -> DataFrame:
    """Compute completeness and value range metrics for each tile.

    Detecting duplicates takes memory for every distinct row. Rows are therefore counted per tile first,
    to size the shuffle and salt large tiles into slices. The salt is a row hash, so duplicates share a slice.
    """
    tile_counts_df, metrics = stage_and_measure(
        points.groupBy("tile").agg(*named_exprs(rows="count(*)")), rows="sum(rows)"
    )
    with tasks_for(points.sparkSession, metrics["rows"]):
        num_partitions = get_shuffle_partitions(points)
        rows_per_slice = (metrics["rows"] or 0) // (
            num_partitions * SLICES_PER_TASK
        ) + 1
        large_tiles_df = tile_counts_df.selectExpr(
            "tile", f"ceil(rows / {rows_per_slice}) AS slices"
        ).filter("slices > 1")
        salted_df = points.join(
            prepare_lookup(large_tiles_df), "tile", "left"
        ).selectExpr(
            "* EXCEPT (slices)",
            "IF(slices IS NULL, 0, pmod(xxhash64(*), slices)) AS slice",
        )
        return stage(
            _aggregate_quality_metrics(
                salted_df.repartition(num_partitions, "tile", "slice")
            )
        )


def _aggregate_quality_metrics(points: DataFrame) -> DataFrame:
    """Aggregate the metrics for :func:`compute_tile_quality`.

    One grouping sets aggregation counts a tile's rows by height and by delivery. The exact median comes from
    the height histogram, whose rows have a null ``delivered_at`` and so form their own window partition.
    """
    distinct_df = points.groupBy(*points.columns).agg(*named_exprs(copies="count(*)"))
    histograms_df = (
        distinct_df.selectExpr("*", f"nullif(elevation, {NO_DATA}) AS height")
        .groupingSets(
            [["tile", "height"], ["tile", "delivered_at"]],
            "tile",
            "height",
            "delivered_at",
        )
        .agg(
            *named_exprs(
                by_height="grouping(height) = 0",
                copies="sum(copies)",
                readings="count(*)",
                unlocated=f"count_if(NOT ({HAS_COORDINATES}))",
            )
        )
        .selectExpr("*", "IF(height IS NULL, 0, readings) AS measured")
        .selectExpr(
            "*",
            "sum(measured) OVER (PARTITION BY tile, delivered_at ORDER BY height) AS at_or_below",
            "sum(measured) OVER (PARTITION BY tile, delivered_at) AS all_measured",
        )
    )
    lower_median = "min(height) FILTER (WHERE 2 * at_or_below >= all_measured)"
    upper_median = "min(height) FILTER (WHERE 2 * at_or_below > all_measured)"
    return histograms_df.groupBy("tile").agg(
        *named_exprs(
            row_count="sum(copies) FILTER (WHERE by_height)",
            repeated_rows="sum(copies - readings) FILTER (WHERE by_height)",
            deliveries="count(delivered_at)",
            unlocated="sum(unlocated) FILTER (WHERE by_height)",
            voids="sum(readings - measured) FILTER (WHERE by_height)",
            min_elevation="min(height)",
            median_elevation=f"{lower_median} / 2 + {upper_median} / 2",
            max_elevation="max(height)",
        )
    )


def find_pits(
    floors: DataFrame,
    places: DataFrame,
    rise: int,
    min_depth: int = 50,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find cells at least ``min_depth`` below all their neighbours, and count the places flooded only by the pit."""
    floors = repartition_by_tile(floors.filter("cell_floor IS NOT NULL"))
    pits_df = (
        floors.selectExpr(
            "cell AS origin",
            "cell_floor AS height",
            f"explode({hexgrid.grid_disk('cell')}) AS cell",
        )
        .unionByName(
            FLAT_GRID.with_cell(places).select("cell", "node_id"),
            allowMissingColumns=True,
        )
        .groupBy("cell")
        .agg(
            *named_exprs(
                cell_floor="min(height) FILTER (WHERE origin = cell)",
                rim="min(height) FILTER (WHERE origin != cell)",
                neighbours="count_if(origin != cell)",
                places="count(node_id)",
            )
        )
        .filter(
            f"neighbours >= {min_neighbours} AND CAST(rim AS BIGINT) - cell_floor >= {min_depth}"
        )
    )
    return pits_df.selectExpr(
        *hexgrid.axial_coordinates("cell"),
        "cell_floor",
        "rim",
        f"IF({is_wet(rise)} AND {is_dry(rise, 'rim')}, places, 0) AS doubtful_places",
    )


def build_flood_pyramid(
    points: DataFrame, rise: int, factors: Sequence[int] = (1, 7, 49, 343)
) -> DataFrame:
    """Aggregate land points at multiple resolutions, scaling the cell size by each factor.

    Hexagons don't nest, so a level can't be derived from the one below. Points are instead pre-aggregated
    once by their cells at all levels, and every level is rolled up from that result.
    """
    cell_exprs = {
        f"cell_{factor}": hexgrid.latlon_to_cell(size=hexgrid.CELL_SIZE * factor)
        for factor in factors
    }
    stack_args = ", ".join(f"{factor}, cell_{factor}" for factor in factors)
    return (
        points.filter(f"{HAS_COORDINATES} AND {IS_LAND}")
        .groupBy(*named_exprs(**cell_exprs))
        .agg(
            *named_exprs(
                points="count(*)",
                flooded=f"count_if({is_wet(rise, 'elevation')})",
                lowest="min(elevation)",
                total="sum(elevation)",
                highest="max(elevation)",
            )
        )
        .selectExpr("*", f"stack({len(factors)}, {stack_args}) AS (factor, cell)")
        .groupBy("factor", "cell")
        .agg(
            *named_exprs(
                points="sum(points)",
                flooded_points="sum(flooded)",
                min_elevation="min(lowest)",
                mean_elevation="sum(total) / sum(points)",
                max_elevation="max(highest)",
            )
        )
        .selectExpr(
            "factor", *hexgrid.axial_coordinates("cell"), "* EXCEPT (factor, cell)"
        )
    )
