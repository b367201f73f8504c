"""Nearest-refuge queries for flooded places. Distance ties between nodes go to the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.operators import elements, refuges
from highground.operators.allocation import NO_HARBOUR
from highground.operators.flooding import (
    cell_floors,
    stage_plan_sites,
    with_cell_floors,
)
from highground.rules import DEFAULT_RISE
from highground.sources.readers import InputTables


def nearest_safe_city(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Select a safe city for each flooded place according to the plan rules.

    Picks the nearest safe city in the neighbourhood (the same or an adjacent coarse cell), even if one outside
    it is closer. If the neighbourhood has no safe city, or has an unnamed one, the search falls back to all
    safe cities within 1000 grid steps.

    Returns:
        ``place_id``, ``city_id`` and ``city_distance`` (both null if no city is found), and ``fallback``.
    """
    matches = refuges.find_nearest_refuges(
        _load_sites(spark, data_dir, rise), rise, [refuges.CITY]
    )
    return matches.selectExpr(
        "place_id", "refuge_id AS city_id", "distance AS city_distance", "fallback"
    )


def nearest_harbour(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find the nearest harbour in each flooded place's neighbourhood, regardless of the harbour's elevation.

    Returns:
        ``place_id``, ``harbour_id`` and ``harbour_distance``. The last two are null and -1 if none is found.
    """
    return refuges.find_nearest_refuges(
        _load_sites(spark, data_dir, rise), rise, [refuges.HARBOUR]
    ).selectExpr(
        "place_id",
        "refuge_id AS harbour_id",
        f"coalesce(distance, {NO_HARBOUR}) AS harbour_distance",
    )


def nearest_city_anywhere(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find the nearest safe city at any distance and compare it with a neighbourhood-only search.

    Returns:
        ``place_id``, ``city_id``, ``city_distance`` and ``extra_steps``, the additional distance to the nearest
        safe city in the neighbourhood, if there is one.
    """
    return refuges.compute_neighbourhood_detours(
        _load_sites(spark, data_dir, rise), rise
    )


def three_nearest_safe_cities(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Rank up to three nearest safe cities within 1000 grid steps of each flooded place.

    Returns:
        ``place_id``, ``choice`` (1-based rank), ``city_id`` and ``city_distance``.
    """
    matches = refuges.find_closest_cities(
        _load_sites(spark, data_dir, rise), rise, k=3
    ).filter("city_id IS NOT NULL")
    return matches.selectExpr(
        "place_id", "rank AS choice", "city_id", "distance AS city_distance"
    )


def approx_nearest_safe_city(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find a safe city at most 25% further away than the nearest one, for fast planet-wide what-if runs.

    Returns:
        ``place_id``, ``city_id`` and the exact ``city_distance`` to that city, null only if no city is safe.
    """
    matches = refuges.find_closest_cities(
        _load_sites(spark, data_dir, rise), rise, within=None, tolerance=0.25
    )
    return matches.selectExpr("place_id", "city_id", "distance AS city_distance")


def nearest_city_great_circle(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find the nearest safe city by great-circle distance, including across the antimeridian and near the poles.

    Returns:
        ``place_id``, ``city_id`` and ``distance_km``, measured between the two nodes' coordinates.
    """
    return refuges.find_cities_by_great_circle(_load_sites(spark, data_dir, rise), rise)


def expanding_ring_search(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Expand the search radius one ring at a time until it contains a safe city, then pick the nearest.

    Returns:
        ``place_id``, ``ring`` (the search radius in coarse cells), ``city_id`` and ``city_distance``.
    """
    return refuges.find_cities_by_expanding_ring(
        _load_sites(spark, data_dir, rise), rise
    )


def nearest_high_ground(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find each flooded place's nearest dry cell, inhabited or not, for immediate escape before relocation.

    Distance ties go to the highest cell. The search is limited to 1000 grid steps.

    Returns:
        ``place_id``, the cell's ``dry_q`` and ``dry_r``, its minimum elevation ``dry_floor``, and ``distance``.
    """
    tables = InputTables(spark, data_dir)
    return refuges.find_nearest_high_ground(
        elements.places(tables.elements), cell_floors(tables.points), rise
    )


def flooded_facilities(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Match each flooded hospital, school or emergency service to the nearest dry facility of the same type.

    Returns:
        ``facility_id``, ``amenity``, ``cell_floor``, ``replacement_id`` and ``distance``. The last two are
        null if there is no replacement within 1000 grid steps.
    """
    tables = InputTables(spark, data_dir)
    return refuges.find_facility_replacements(
        with_cell_floors(elements.extract_facilities(tables.elements), tables.points),
        rise,
    )


def _load_sites(spark: SparkSession, data_dir: str, rise: int) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return stage_plan_sites(tables.elements, tables.points, rise)
