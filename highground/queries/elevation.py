"""Terrain queries over the elevation points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.functions import hexgrid
from highground.functions.rise import is_wet
from highground.operators import elements, terrain
from highground.operators.flooding import cell_floors, get_places_with_floors
from highground.operators.spot_heights import with_own_elevation
from highground.plans.intake import write_bucketed_tables
from highground.rules import DEFAULT_RISE
from highground.sources.readers import InputTables
from highground.sources.workspace import new_temp_path


def cell_lowest_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum elevation (the cell floor) of each cell that contains a point.

    Returns:
        ``cell_q``, ``cell_r`` and ``cell_floor``, which is null if all elevations in the cell are null.
    """
    return cell_floors(InputTables(spark, data_dir).points).selectExpr(
        *hexgrid.axial_coordinates("cell"), "cell_floor"
    )


def lowest_point_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest point in each cell, so that a flood classification can be traced to one measurement.

    Ties are broken by earliest delivery, then lowest latitude, then lowest longitude.

    Returns:
        ``cell_q``, ``cell_r``, ``elevation``, ``lat``, ``lon`` and ``delivered_at``.
    """
    lowest_points_df = terrain.find_lowest_points(InputTables(spark, data_dir).points)
    return lowest_points_df.selectExpr(
        *hexgrid.axial_coordinates("cell"), "elevation", "lat", "lon", "delivered_at"
    )


def point_height_above_floor(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Measure, per tile, how much the cell minimum underestimates the terrain elevation.

    Returns:
        ``tile``, the number of ``points`` with coordinates and an elevation, their ``mean_height`` and
        ``max_height`` above the cell floor, and ``dry_in_flooded_cell``: the number of points that are above
        the water level although their cell is flooded.
    """
    return terrain.compute_heights_above_floor(
        InputTables(spark, data_dir).points, rise
    )


def lowest_elevation_by_place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum cell elevation per place name, as a flood check for plans keyed only by name.

    Returns:
        ``name`` (null for unnamed places), the number of ``places`` whose cell contains a point, and their
        ``lowest_elevation``.
    """
    tables = InputTables(spark, data_dir)
    return terrain.compute_min_elevation_by_name(
        elements.places(tables.elements), tables.points
    )


def bucketed_place_elevation(
    spark: SparkSession,
    data_dir: str,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Join places to their cell floors using two catalog tables bucketed by cell, which avoids a shuffle.

    Overwrites the tables ``places_by_cell`` and ``floors_by_cell``, and leaves ``places_by_cell`` cached.

    Returns:
        For each place with a cell floor: ``place_id``, ``name``, ``kind``, ``cell_q``, ``cell_r`` and ``cell_floor``.
    """
    tables = InputTables(spark, data_dir)
    joined_df = write_bucketed_tables(
        tables.elements,
        tables.points,
        output or new_temp_path(spark, "bucketed"),
        buckets,
    )
    return joined_df.selectExpr(
        "node_id AS place_id",
        "name",
        "kind",
        *hexgrid.axial_coordinates("cell"),
        "cell_floor",
    )


def tile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and value range of each tile before it is used in a plan.

    Returns:
        ``tile``, ``row_count`` and ``repeated_rows``. After deduplication: ``deliveries``, ``unlocated``
        (rows missing a coordinate), ``voids`` (rows without a measurement), and the ``min_elevation``, exact
        ``median_elevation`` and ``max_elevation`` of the measured rows.
    """
    return terrain.compute_tile_quality(InputTables(spark, data_dir).points)


def elevation_pits(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find cells far lower than all their neighbours, where one outlier may wrongly mark a place as flooded.

    A pit has at least three neighbours with a cell floor and is at least 50 metres below the lowest of them.

    Returns:
        ``cell_q``, ``cell_r``, ``cell_floor``, ``rim`` (the lowest neighbouring floor) and ``doubtful_places``:
        the number of places in a pit that is flooded while its rim is not.
    """
    tables = InputTables(spark, data_dir)
    return terrain.find_pits(
        cell_floors(tables.points), elements.places(tables.elements), rise
    )


def place_own_elevation(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Compare each place's flood status based on its nearest measured point with that based on its cell floor.

    Returns:
        ``place_id``, ``own_elevation`` (null if there is no measurement within 0.01 degrees), ``cell_floor`` and
        ``verdict_differs``: whether exactly one of the two elevations is flooded.
    """
    tables = InputTables(spark, data_dir)
    return with_own_elevation(
        get_places_with_floors(tables.elements, tables.points), tables.points
    ).selectExpr(
        "node_id AS place_id",
        "own_elevation",
        "cell_floor",
        f"{is_wet(rise, 'own_elevation')} != {is_wet(rise)} AS verdict_differs",
    )


def flood_map_pyramid(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Aggregate measured land points into a flood map at four zoom levels, from the fine grid to the coarse grid.

    Returns:
        For each grid scale ``factor`` and each non-empty cell (``cell_q``, ``cell_r``):
        ``points``, ``flooded_points``, ``min_elevation``, ``mean_elevation`` and ``max_elevation``.
    """
    return terrain.build_flood_pyramid(InputTables(spark, data_dir).points, rise)
