"""Relocation queries with limited capacity, shelters and hubs. Places and cities without people are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.models.hubs import cluster_hubs
from highground.operators.capacity import (
    relocate_within_capacity,
    build_relocation_parties,
)
from highground.operators.flooding import get_places_with_floors
from highground.operators.shelters import select_shelters
from highground.operators.transport import relocate_with_least_travel
from highground.rules import DEFAULT_RISE
from highground.sources.readers import InputTables


def capacity_limited_relocation(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Assign evacuees to cities, capping each city's intake at its population and reassigning the overflow.

    In each round, places apply to the nearest city within 25 grid steps that has remaining capacity. Cities
    admit the nearest applicants first.

    Returns:
        ``place_id``, ``city_id`` and ``evacuees``. ``city_id`` is null for unassigned evacuees.
    """
    return relocate_within_capacity(
        build_relocation_parties(_load_places(spark, data_dir), rise)
    )


def least_travel_relocation(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Assign a near-maximum number of evacuees to capacity-limited cities with near-minimum total travel.

    Travel is limited to 25 grid steps, and each city's intake is capped at its population. The result houses
    at least 96% of the maximum feasible number, with at most 1.1 times the minimum travel needed to house
    that maximum.

    Returns:
        One row per assigned place-city pair: ``place_id``, ``city_id``, ``distance`` and ``evacuees``.
    """
    return relocate_with_least_travel(
        build_relocation_parties(_load_places(spark, data_dir), rise)
    )


def shelter_site_selection(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, shelters: int = 20
) -> DataFrame:
    """Greedily select dry places as emergency shelters, each covering the most evacuees not yet covered.

    A shelter covers the flooded places within 10 grid steps. Selection stops early when no site adds coverage.

    Returns:
        ``pick`` (1-based selection order), ``site_id``, and the ``new_places`` and ``new_people`` it covers.
    """
    return select_shelters(_load_places(spark, data_dir), rise, shelters)


def evacuation_hub_clusters(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, hubs: int = 20
) -> DataFrame:
    """Cluster flooded places around staging hubs using population-weighted k-means on planar lat/lon.

    Returns:
        ``place_id``, its nearest ``hub`` (numbered from 1), and that hub's ``hub_lat`` and ``hub_lon``.
    """
    return cluster_hubs(_load_places(spark, data_dir), rise, hubs)


def _load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return get_places_with_floors(tables.elements, tables.points)
