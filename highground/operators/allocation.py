"""Allocate evacuees to their nearest refuges and compute the population change at each destination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from highground.functions.sql import double, named_exprs, quoted
from highground.operators.ranking import first_per_key
from highground.operators.refuges import CITY, find_nearest_refuges
from highground.operators.staging import stage
from highground.rules import STANDARD_RULES, PlanRules

NO_HARBOUR = -1
# A pivot compares every row with each pivot value, so longer sweeps use one row per rise instead.
MAX_PIVOTED_RISES = 16


def build_departures(
    refuges: DataFrame,
    rules: PlanRules = STANDARD_RULES,
    group_cols: Sequence[str] = (),
    rises: Sequence[int] = (),
) -> DataFrame:
    """Return one row per evacuated place, with its destination city and harbour distance.

    If the rules deduplicate places by name, the one nearest to its city is kept, with the minimum harbour
    distance in the group. One aggregation does both, so frequent names are partially aggregated before the shuffle.
    If the last of ``group_cols`` holds a sweep's ``rises``, they are pivoted to shuffle each name as a single row.

    Returns:
        ``place_id``, ``place``, ``people``, ``city_id``, ``city_name``, ``city_population``,
        ``city_distance`` and ``harbour_distance``. With no nearby harbour, ``harbour_distance`` is -1 if
        the rules treat a missing harbour as near, and null otherwise.
    """
    if rules.merge_namesakes:
        eligible_df = refuges.filter("name IS NOT NULL")
        dedup_key = "name"
    else:
        eligible_df, dedup_key = refuges, "place_id"
    journey_expr = """struct(
        distance AS city_distance, place_id, name AS place, people,
        refuge_id AS city_id, refuge_name AS city_name, refuge_population AS city_population)"""
    harbour_distance_expr = (
        f"coalesce(distance, {NO_HARBOUR})"
        if rules.missing_harbour_is_near
        else "distance"
    )
    agg_exprs = named_exprs(
        journey=f"min({journey_expr}) FILTER (WHERE refuge = 'city' AND distance IS NOT NULL)",
        harbour_distance=f"min({harbour_distance_expr}) FILTER (WHERE refuge = 'harbour')",
    )
    if 1 < len(rises) <= MAX_PIVOTED_RISES:
        *other_cols, rise_col = group_cols
        pivoted_df = (
            eligible_df.groupBy(*other_cols, dedup_key)
            .pivot(rise_col, list(rises))
            .agg(*agg_exprs)
        )
        stack_args = ", ".join(
            f"{rise}, `{rise}_journey`, `{rise}_harbour_distance`" for rise in rises
        )
        aggregated_df = pivoted_df.selectExpr(
            *other_cols,
            f"stack({len(rises)}, {stack_args}) AS ({rise_col}, journey, harbour_distance)",
        )
    else:
        aggregated_df = eligible_df.groupBy(*group_cols, dedup_key).agg(*agg_exprs)
    return aggregated_df.filter("journey IS NOT NULL").selectExpr(
        *group_cols, "journey.*", "harbour_distance"
    )


def allocate_evacuees(
    departures: DataFrame,
    rules: PlanRules = STANDARD_RULES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Split each departure's evacuees between its city and a harbour, if the harbour is no further than the city.

    Returns:
        One row per ``route`` taken (``city`` or ``harbour``), with ``place_id``, ``place``, ``city_id``,
        ``num_evacuees`` (unrounded), ``destination`` and its ``old_population``. For harbour routes,
        ``old_population`` is 0, or null if the city's population is null.
    """
    is_city_route = "route = 'city'"
    harbour_share = f"IF(sails, {double(rules.harbour_share)}, 0)"
    return (
        departures.selectExpr(
            "*", "coalesce(harbour_distance <= city_distance, false) AS sails"
        )
        .selectExpr(
            "*", "explode(IF(sails, array('city', 'harbour'), array('city'))) AS route"
        )
        .selectExpr(
            *group_cols,
            "place_id",
            "place",
            "route",
            f"IF({is_city_route}, city_id, NULL) AS city_id",
            f"people * IF({is_city_route}, 1 - {harbour_share}, {harbour_share}) AS num_evacuees",
            f"IF({is_city_route}, city_name, {quoted(rules.harbour_destination)}) AS destination",
            f"IF({is_city_route} OR city_population IS NULL, city_population, 0) AS old_population",
        )
    )


def compute_population_change(allocations: DataFrame) -> DataFrame:
    """Compute each destination's old and new population. Cities sharing a name are averaged over their allocations."""
    return allocations.groupBy("destination").agg(
        *named_exprs(
            old_population="avg(old_population)",
            new_population="avg(old_population) + sum(num_evacuees)",
        )
    )


def count_evacuees(
    sites: DataFrame, rise: int, rules: PlanRules = STANDARD_RULES
) -> DataFrame:
    """Return one row with the plan's ``total_evacuees``. Harbours don't affect the total, so their search is skipped."""
    departures = build_departures(
        find_nearest_refuges(sites, rise, [CITY], rules), rules
    )
    return departures.agg(*named_exprs(total_evacuees="CAST(sum(people) AS DOUBLE)"))


def find_excluded_places(sites: DataFrame, rise: int) -> DataFrame:
    """Return the flooded or possibly flooded places that the standard plan excludes, each with a ``reason``."""
    flooded_df = stage(
        find_nearest_refuges(sites, rise, [CITY]).select(
            "place_id", "name", "people", "distance"
        )
    )
    eligible_df = flooded_df.filter("name IS NOT NULL AND distance IS NOT NULL")
    included_df = first_per_key(eligible_df, ["name"], ["distance", "place_id"])
    excluded_df = flooded_df.join(included_df, "place_id", "left_anti").selectExpr(
        "place_id",
        "name",
        "people",
        "CASE WHEN name IS NULL THEN 'unnamed' WHEN distance IS NULL THEN 'no_city' ELSE 'same_name' END AS reason",
    )
    no_elevation_df = sites.filter(
        "kind != 'harbour' AND cell_floor IS NULL"
    ).selectExpr("node_id AS place_id", "name", "people", "'no_elevation' AS reason")
    return excluded_df.unionByName(no_elevation_df)
