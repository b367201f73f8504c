"""Reports on flood exposure and on the evacuation load on cities, harbours and roads.

These reports include both named and unnamed places. A place's *closest city* is the nearest safe city
within 1000 grid steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.functions.rise import is_wet
from highground.operators import elements, exposure
from highground.operators.flooding import (
    is_flooded,
    is_safe_city,
    get_places_with_floors,
    stage_plan_sites,
    with_cell_floors,
)
from highground.operators.grids import FLAT_GRID
from highground.operators.outlines import compute_outline_flooding
from highground.operators.roads import compute_road_flooding
from highground.rules import DEFAULT_RISE
from highground.sources.readers import InputTables


def flooded_places(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Return the flooded places and their evacuee counts.

    Points above the new sea level can't affect the result, so they are filtered out at the scan.

    Returns:
        ``place_id``, ``name``, ``num_evacuees`` (null if the population can't be parsed) and ``cell_floor``.
    """
    tables = InputTables(spark, data_dir)
    flooded_df = get_places_with_floors(
        tables.elements, tables.points.filter(is_wet(rise, "elevation"))
    ).filter(is_flooded(rise))
    return flooded_df.selectExpr(
        "node_id AS place_id", "name", "people AS num_evacuees", "cell_floor"
    )


def safe_cities(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Return the cities that are not flooded and can receive evacuees. Cities with no cell floor are excluded.

    Returns:
        ``city_id``, ``destination`` (the city name), ``safe_population`` (may be fractional) and ``cell_floor``.
    """
    tables = InputTables(spark, data_dir)
    cities_df = elements.extract_places_and_harbours(tables.elements).filter(
        "kind = 'city'"
    )
    safe_cities_df = with_cell_floors(cities_df, tables.points).filter(
        is_safe_city(rise)
    )
    return safe_cities_df.selectExpr(
        "node_id AS city_id",
        "name AS destination",
        "population AS safe_population",
        "cell_floor",
    )


def flood_exposure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flooded places, their population and the remaining safe cities for every valid rise.

    Returns:
        ``rise`` from 0 to 8848, ``flooded_places``, ``flooded_people`` and ``safe_cities``.
    """
    tables = InputTables(spark, data_dir)
    return exposure.compute_exposure_curve(
        get_places_with_floors(tables.elements, tables.points)
    )


def flood_exposure_by_month(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Track how map edits change flood exposure each month, to show when the plan needs to be refreshed.

    Returns:
        For each UTC ``month`` with an edit to a node that is a place in any version: ``flooded_places`` and
        ``flooded_people`` at month end, and the number of flooded places ``added`` and ``removed`` that month.
    """
    tables = InputTables(spark, data_dir)
    return exposure.compute_monthly_exposure(
        tables.elements, tables.changes, tables.points, rise
    )


def area_flood_exposure(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Aggregate flooded places and population per area, by place kind and in total.

    Returns:
        ``area_id``, ``kind``, ``places``, ``flooded_places`` and ``flooded_people``. Every area, even an empty
        one, has a total row with kind ``all``.
    """
    tables = InputTables(spark, data_dir)
    return exposure.compute_area_exposure(
        get_places_with_floors(tables.elements, tables.points), tables.areas, rise
    )


def area_land_loss(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Compute each area's flooded land in square kilometres and its mean flood depth.

    A cell's true surface area is split evenly among its measured points, so sampling density doesn't bias the
    result. Each cell is assigned to the areas that contain its centre.

    Returns:
        For each ``area_id`` with land: ``land_km2``, ``flooded_km2`` and the flooded land's ``mean_depth`` in metres.
    """
    tables = InputTables(spark, data_dir)
    return exposure.compute_land_loss(tables.points, tables.areas, rise)


def partial_flood_exposure(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Estimate each place's affected population from the flooded fraction of its cell rather than a binary status.

    Returns:
        ``place_id``, the number of measured ``land_points`` in its cell, their ``flooded_share``, and
        ``affected_people`` (that share of the population). The last two are null if the cell has no land points.
    """
    tables = InputTables(spark, data_dir)
    return exposure.compute_partial_exposure(
        elements.places(tables.elements), tables.points, rise
    )


def neighbourhood_shelter_balance(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Compare each coarse cell's evacuees with the safe cities and harbours in that cell and its six neighbours.

    Returns:
        ``coarse_q`` and ``coarse_r``, the cell's own ``flooded_places`` and ``evacuees``, and the neighbourhood's
        ``safe_cities``, their ``residents`` and its ``harbours``.
    """
    tables = InputTables(spark, data_dir)
    sites_df = FLAT_GRID.with_coarse(
        with_cell_floors(
            elements.extract_places_and_harbours(tables.elements), tables.points
        )
    )
    return exposure.compute_neighbourhood_balance(sites_df, rise)


def most_burdened_cities(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, top: int = 100
) -> DataFrame:
    """Rank safe cities by incoming evacuees per resident, assuming all evacuees go to their closest city.

    Returns:
        The ``top`` cities by ``burden`` (``arrivals`` divided by ``residents``), with ``position`` and ``city_id``.
    """
    tables = InputTables(spark, data_dir)
    return exposure.rank_cities_by_burden(
        stage_plan_sites(tables.elements, tables.points, rise), rise, top
    )


def harbour_load(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Compute the number of evacuees that would embark at each harbour.

    A flooded place sends a quarter of its population to the nearest harbour in its neighbourhood, unless a
    safe city is closer.

    Returns:
        For every ``harbour_id``, including unused ones: the number of ``places`` using it and their ``passengers``.
    """
    tables = InputTables(spark, data_dir)
    return exposure.compute_harbour_loads(
        stage_plan_sites(tables.elements, tables.points, rise), rise
    )


def evacuation_flows(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Aggregate evacuee flows to the closest cities by origin and destination coarse cell, for transport planning.

    Returns:
        ``from_q``, ``from_r``, ``to_q`` and ``to_r``, with ``places``, ``evacuees``, ``mean_steps`` (the
        population-weighted mean grid distance) and ``max_steps``.
    """
    tables = InputTables(spark, data_dir)
    return exposure.aggregate_coarse_flows(
        stage_plan_sites(tables.elements, tables.points, rise), rise
    )


def destination_shift_between_rises(
    spark: SparkSession,
    data_dir: str,
    lower: int = DEFAULT_RISE,
    higher: int = 2 * DEFAULT_RISE,
) -> DataFrame:
    """Compare two rises to find newly flooded places and places whose closest city becomes flooded.

    Returns:
        For each ``place_id`` flooded at the higher rise: its closest city at each rise (by default ``city_at_10``
        and ``city_at_20``) and a ``status`` of ``newly_flooded``, ``stranded``, ``same`` or ``redirected``.
    """
    tables = InputTables(spark, data_dir)
    return exposure.compare_destinations(
        stage_plan_sites(tables.elements, tables.points, higher), lower, higher
    )


def flooded_roads(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Measure how much of each road is flooded and therefore unusable for evacuation.

    A segment connects two consecutive ``highway`` nodes that have coordinates, and is flooded if either node is.

    Returns:
        For each ``way_id`` with a flooded segment: total ``segments`` and ``length_km``, ``flooded_segments``
        and ``flooded_km``.
    """
    tables = InputTables(spark, data_dir)
    return compute_road_flooding(tables.elements, tables.points, rise)


def flooded_outlines(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Measure flooding in settlements and islands that are mapped as outlines, which the plan ignores.

    An outline is a closed way with a place tag and at least four node references. Its nodes with coordinates form
    a planar lat/lon polygon, which may self-intersect; the point-in-polygon test uses the even-odd rule.

    Returns:
        For each ``way_id``: the measured ``land_points`` inside, the ``flooded_points`` among them, and their
        ``lowest_elevation``.
    """
    tables = InputTables(spark, data_dir)
    return compute_outline_flooding(tables.elements, tables.points, rise)
