"""Reports on exposure to sea level rise and the resulting evacuation load on cities and harbours.

``places`` and ``sites`` come from ``get_places_with_floors`` and ``stage_plan_sites`` in :mod:`highground.operators.flooding`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions import geodesy, hexgrid
from highground.functions.rise import MAX_RISE, is_wet, validate_rise
from highground.functions.sql import double, named_exprs, utc_date
from highground.operators.areas import build_area_index, join_to_areas
from highground.operators.cell_sets import with_membership_flag
from highground.operators.elements import POPULATION_EXPR, is_place
from highground.operators.flooding import (
    is_flooded,
    is_safe_city,
    assign_points_to_cells,
    wet_cells,
    with_cell_aggregates,
)
from highground.operators.grids import FLAT_GRID
from highground.operators.ranking import first_per_key
from highground.operators.refuges import find_closest_cities, find_embarkation_harbours
from highground.operators.terrain import IS_LAND, IS_MEASURED
from highground.operators.versions import LATEST_FIRST_ORDER, get_node_versions
from highground.rules import STANDARD_RULES, PlanRules

# The lowest valid rise that floods a place with a known cell_floor, or MAX_RISE + 1 if no valid rise does.
MIN_FLOODING_RISE_EXPR = (
    f"CAST(least(greatest(ceil(cell_floor), 0), {MAX_RISE + 1}) AS INT)"
)


def compute_exposure_curve(places: DataFrame) -> DataFrame:
    """Count flooded places, flooded people and safe cities at every valid rise.

    Places are pre-aggregated by the lowest rise that floods them, so the running sums process one row per rise.
    """
    increments = places.filter("cell_floor IS NOT NULL").selectExpr(
        f"{MIN_FLOODING_RISE_EXPR} AS rise",
        "1 AS places",
        "people",
        "IF(kind = 'city', 1, 0) AS cities",
    )
    all_rises = places.sparkSession.range(0, MAX_RISE + 2, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS rise", "0 AS places", "0 AS people", "0 AS cities"
    )
    return (
        increments.unionByName(all_rises)
        .groupBy("rise")
        .agg(
            *named_exprs(
                places="sum(places)", people="sum(people)", cities="sum(cities)"
            )
        )
        .selectExpr(
            "rise",
            "sum(places) OVER (ORDER BY rise) AS flooded_places",
            "sum(people) OVER (ORDER BY rise) AS flooded_people",
            "sum(cities) OVER () - sum(cities) OVER (ORDER BY rise) AS safe_cities",
        )
        .filter(f"rise <= {MAX_RISE}")
    )


def compute_monthly_exposure(
    elements: DataFrame, changes: DataFrame, points: DataFrame, rise: int
) -> DataFrame:
    """Count flooded places and people at the end of each month that has edits.

    To avoid rebuilding the map for each month, each node's latest version per month contributes a delta
    from its previous state, so all windows operate on monthly rows. Snapshot rows have a null month.
    """
    versions = FLAT_GRID.with_cell(get_node_versions(elements, changes, is_place()))
    flooded_condition = f"wet AND NOT deleted AND {is_place()}"
    states = with_membership_flag(versions, wet_cells(points, rise), "wet").selectExpr(
        "id",
        "version",
        "from_snapshot",
        f"IF(from_snapshot, NULL, trunc({utc_date('edited_at')}, 'month')) AS month",
        f"IF({flooded_condition}, 1, 0) AS places",
        f"IF({flooded_condition}, coalesce({POPULATION_EXPR}, 0), 0L) AS people",
    )
    node_window = "OVER (PARTITION BY id ORDER BY month NULLS FIRST)"
    return (
        first_per_key(states, ["id", "month"], LATEST_FIRST_ORDER)
        .selectExpr(
            "id",
            "month",
            f"max(struct(version, from_snapshot, places, people)) {node_window} AS state",
        )
        .selectExpr(
            "month",
            f"state.places - lag(state.places, 1, 0) {node_window} AS places",
            f"state.people - lag(state.people, 1, 0) {node_window} AS people",
        )
        .groupBy("month")
        .agg(
            *named_exprs(
                added="count_if(places > 0)",
                removed="count_if(places < 0)",
                people="sum(people)",
            )
        )
        .selectExpr(
            "month",
            "sum(added - removed) OVER (ORDER BY month NULLS FIRST) AS flooded_places",
            "sum(people) OVER (ORDER BY month NULLS FIRST) AS flooded_people",
            "added",
            "removed",
        )
        .filter("month IS NOT NULL")
    )


def compute_area_exposure(places: DataFrame, areas: DataFrame, rise: int) -> DataFrame:
    """Count places, flooded places and flooded people by area and kind, with area totals under kind ``all``."""
    area_places = join_to_areas(places, build_area_index(areas)).selectExpr(
        "area_id",
        "explode(array(kind, 'all')) AS kind",
        "node_id",
        f"{is_wet(rise)} AS flooded",
        "people",
    )
    return (
        area_places.unionByName(
            areas.selectExpr("area_id", "'all' AS kind"), allowMissingColumns=True
        )
        .groupBy("area_id", "kind")
        .agg(
            *named_exprs(
                places="count(node_id)",
                flooded_places="count_if(flooded)",
                flooded_people="coalesce(sum(people) FILTER (WHERE flooded), 0)",
            )
        )
    )


def compute_land_loss(points: DataFrame, areas: DataFrame, rise: int) -> DataFrame:
    """Compute each area's total and flooded land in square km and mean flood depth, aggregating by cell before the join."""
    flooded_land_condition = f"surface = 'land' AND {is_wet(rise, 'elevation')}"
    cells = (
        assign_points_to_cells(points.filter(IS_MEASURED))
        .groupBy("cell")
        .agg(
            *named_exprs(
                land_share="count_if(surface = 'land') / count(*)",
                flooded_share=f"count_if({flooded_land_condition}) / count(*)",
                depth=f"avg(IF({flooded_land_condition}, {rise}D - elevation, 0))",
            )
        )
        .filter("land_share > 0")
        .selectExpr("*", *hexgrid.centre("cell"))
        .selectExpr(
            "*", f"{geodesy.square_degrees_to_km2(hexgrid.CELL_SQUARE_DEGREES)} AS km2"
        )
    )
    area_aggregates = named_exprs(
        land_km2="sum(km2 * land_share)",
        flooded_km2="sum(km2 * flooded_share)",
        mean_depth="try_divide(sum(km2 * depth), sum(km2 * flooded_share))",
    )
    return (
        join_to_areas(cells, build_area_index(areas))
        .groupBy("area_id")
        .agg(*area_aggregates)
    )


def compute_partial_exposure(
    places: DataFrame, points: DataFrame, rise: int
) -> DataFrame:
    """Estimate each place's affected population from the fraction of flooded land points in its cell."""
    flooded_share_expr = f"count_if({is_wet(rise, 'elevation')}) / count(*)"
    return with_cell_aggregates(
        places,
        points.filter(IS_LAND),
        land_points="count(*)",
        flooded_share=flooded_share_expr,
    ).selectExpr(
        "node_id AS place_id",
        "coalesce(land_points, 0) AS land_points",
        "flooded_share",
        "flooded_share * people AS affected_people",
    )


def compute_neighbourhood_balance(sites: DataFrame, rise: int) -> DataFrame:
    """Compare each coarse cell's evacuees with the safe cities and harbours in that cell and its six neighbours."""
    cell_aggregates = {
        "flooded_places": f"count_if({is_flooded(rise)})",
        "evacuees": f"coalesce(sum(people) FILTER (WHERE {is_flooded(rise)}), 0)",
    }
    neighbourhood_aggregates = {
        "safe_cities": f"count_if({is_safe_city(rise)})",
        "residents": f"coalesce(sum(people) FILTER (WHERE {is_safe_city(rise)}), 0)",
        "harbours": "count_if(kind = 'harbour')",
    }
    return (
        sites.groupBy(*named_exprs(origin="coarse"))
        .agg(*named_exprs(**cell_aggregates, **neighbourhood_aggregates))
        .selectExpr("*", f"explode({hexgrid.grid_disk('origin')}) AS coarse")
        .groupBy("coarse")
        .agg(
            *named_exprs(
                **{
                    column: f"sum({column}) FILTER (WHERE origin = coarse)"
                    for column in cell_aggregates
                }
            ),
            *named_exprs(
                **{column: f"sum({column})" for column in neighbourhood_aggregates}
            ),
        )
        .filter("flooded_places > 0")
        .selectExpr(
            *hexgrid.axial_coordinates("coarse"),
            *cell_aggregates,
            *neighbourhood_aggregates,
        )
    )


def rank_cities_by_burden(sites: DataFrame, rise: int, top_n: int) -> DataFrame:
    """Return the ``top_n`` safe cities ranked by arriving evacuees per resident."""
    return (
        find_closest_cities(sites, rise)
        .filter("people > 0 AND residents > 0")
        .groupBy("city_id", "residents")
        .agg(*named_exprs(arrivals="sum(people)", burden="sum(people) / residents"))
        .orderBy(F.desc("burden"), "city_id")
        .limit(top_n)
        .selectExpr(
            "row_number() OVER (ORDER BY burden DESC, city_id) AS position", "*"
        )
    )


def aggregate_coarse_flows(sites: DataFrame, rise: int) -> DataFrame:
    """Aggregate evacuations into origin-destination flows between coarse cells."""
    return (
        find_closest_cities(sites, rise)
        .filter("people > 0 AND city_id IS NOT NULL")
        .groupBy("coarse", "city_coarse")
        .agg(
            *named_exprs(
                places="count(*)",
                evacuees="sum(people)",
                mean_steps="sum(CAST(people AS DOUBLE) * distance) / sum(people)",
                max_steps="max(distance)",
            )
        )
        .selectExpr(
            *hexgrid.axial_coordinates("coarse", "from_"),
            *hexgrid.axial_coordinates("city_coarse", "to_"),
            "* EXCEPT (coarse, city_coarse)",
        )
    )


def compute_harbour_loads(
    sites: DataFrame, rise: int, rules: PlanRules = STANDARD_RULES
) -> DataFrame:
    """Count the places and passengers assigned to each harbour, including unused harbours."""
    harbours = sites.filter("kind = 'harbour'").selectExpr("node_id AS harbour_id")
    return (
        find_embarkation_harbours(sites, rise)
        .unionByName(harbours, allowMissingColumns=True)
        .groupBy("harbour_id")
        .agg(
            *named_exprs(
                places="count(place_id)",
                passengers=f"coalesce(sum(people), 0) * {double(rules.harbour_share)}",
            )
        )
    )


def compare_destinations(
    sites: DataFrame, lower_rise: int, higher_rise: int
) -> DataFrame:
    """For each place flooded at ``higher_rise``, return its closest city at both rises and a change ``status``."""
    if validate_rise(lower_rise) >= validate_rise(higher_rise):
        raise ValueError(
            f"the lower rise must be below the higher one, got {lower_rise} and {higher_rise}"
        )
    lower_city_col = f"city_at_{lower_rise}"
    higher_city_col = f"city_at_{higher_rise}"
    return (
        find_closest_cities(
            sites.selectExpr(
                "*", f"explode(array({lower_rise}, {higher_rise})) AS rise"
            ),
            "rise",
            by=["rise"],
        )
        .groupBy("place_id")
        .agg(
            *named_exprs(
                **{
                    f"city_at_{rise}": f"min(city_id) FILTER (WHERE rise = {rise})"
                    for rise in (lower_rise, higher_rise)
                }
            ),
            *named_exprs(flooded_from="min(rise)"),
        )
        .selectExpr(
            "place_id",
            lower_city_col,
            higher_city_col,
            f"""CASE
                WHEN flooded_from = {higher_rise} THEN 'newly_flooded'
                WHEN {higher_city_col} IS NULL THEN 'stranded'
                WHEN {higher_city_col} = {lower_city_col} THEN 'same'
                ELSE 'redirected' END AS status""",
        )
    )
