"""Find evacuation destinations for flooded places using nearest-neighbour joins.

``sites`` is the output of :func:`highground.operators.flooding.stage_plan_sites`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from highground.functions import geodesy, hexgrid
from highground.functions.rise import Rise, is_dry, is_wet
from highground.functions.spaces import HEX_GRID_SPACE, UNIT_SPHERE_SPACE
from highground.functions.sql import named_exprs, quoted
from highground.operators.cell_sets import build_cell_set, filter_by_cell_set
from highground.operators.flooding import is_flooded, is_safe_city
from highground.operators.grids import FLAT_GRID, Grid
from highground.operators.nearest import ZoneFilter, nearest
from highground.operators.staging import prepare_lookup, stage
from highground.rules import MAX_STEPS, STANDARD_RULES, PlanRules

CITY, HARBOUR = "city", "harbour"
# Restrict a search to the ``nearby`` coarse cells unless ``anywhere`` is true.
NEIGHBOURHOOD_FILTER = ZoneFilter(
    ["coarse"],
    "anywhere OR array_contains(nearby, _to_coarse)",
    inputs=["anywhere", "nearby"],
)


def find_nearest_refuges(
    sites: DataFrame,
    rise: Rise,
    kinds: Sequence[str] = (CITY, HARBOUR),
    rules: PlanRules = STANDARD_RULES,
    grid: Grid = FLAT_GRID,
    by: Sequence[str] = (),
    swept: Sequence[int] = (),
) -> DataFrame:
    """Find the nearest refuge of each kind for every flooded place.

    The search covers a place's own coarse cell and the adjacent ones. If they contain no safe city, it
    falls back to all cities within ``rules.max_steps``; harbours have no fallback. The fallback is
    precomputed per coarse cell, so all searches run in a single join. Sites with different values in
    the ``by`` columns belong to independent runs.

    If the runs repeat the same sites for each value of a ``rise`` column, pass those values in ``swept``.
    Harbours never flood, so they are then searched only at the highest rise and the result is reused for the others.

    Returns:
        One row per flooded place and ``refuge`` kind, with ``place_id``, ``name``, ``people`` and ``fallback``,
        plus ``refuge_id``, ``refuge_name``, ``refuge_population`` and ``distance``, which are null if unmatched.
    """
    refuge_filters = {CITY: is_safe_city(rise), HARBOUR: "kind = 'harbour'"}
    refuges = sites.filter(
        " OR ".join(refuge_filters[kind] for kind in kinds)
    ).selectExpr(
        *by,
        "cell",
        "coarse",
        "kind AS refuge",
        "node_id AS refuge_id",
        "name AS refuge_name",
        "population AS refuge_population",
    )
    flooded = grid.with_nearby(sites.filter(is_flooded(rise)))
    needs_fallback = "false"
    if CITY in kinds:
        cities = grid.with_nearby(sites.filter(is_safe_city(rise)))
        flooded = flooded.join(
            _neighbourhoods(cities, rules, by), [*by, "coarse"], "left"
        )
        needs_fallback = "refuge = 'city' AND served IS NOT TRUE"
    searches = flooded.selectExpr(
        "*", f"explode(array({', '.join(map(quoted, kinds))})) AS refuge"
    ).selectExpr(
        *by,
        "cell",
        "coarse",
        "nearby",
        "refuge",
        "node_id AS place_id",
        "name",
        "people",
        "cell_floor",
        f"{needs_fallback} AS anywhere",
    )
    if swept:
        sweep_filter = f"refuge = 'city' OR {rise} = {max(swept)}"
        searches = searches.filter(sweep_filter)
        refuges = refuges.filter(sweep_filter)
    matches = nearest(
        grid.as_sources(searches).drop("cell"),
        grid.as_targets(refuges, rules.max_steps).drop("cell"),
        HEX_GRID_SPACE,
        key=["place_id"],
        ties=["refuge_id"],
        by=[*by, *grid.chart, "refuge"],
        zones=NEIGHBOURHOOD_FILTER,
        within=rules.max_steps,
    )
    if swept:
        exploded_rises = f"explode(IF(refuge = 'city', array({rise}), array({', '.join(map(str, swept))}))) AS {rise}"
        matches = matches.selectExpr(f"* EXCEPT ({rise})", exploded_rises).filter(
            is_wet(rise)
        )
    place_cols = ("place_id", "name", "people", "anywhere AS fallback")
    return matches.selectExpr(
        *by,
        "refuge",
        *place_cols,
        "refuge_id",
        "refuge_name",
        "refuge_population",
        "distance",
    )


def _neighbourhoods(
    cities: DataFrame, rules: PlanRules, by: Sequence[str]
) -> DataFrame:
    """Build a lookup of ``coarse`` cells with a nearby city, where ``served`` is true if no fallback is needed."""
    is_served = (
        "bool_and(name IS NOT NULL)"
        if rules.unnamed_city_widens_search
        else "count(*) > 0"
    )
    nearby_cities = cities.selectExpr(*by, "name", "explode(nearby) AS coarse")
    cells = nearby_cities.groupBy(*by, "coarse").agg(*named_exprs(served=is_served))
    # There are under 2,000 coarse cells worldwide. Only the number of runs is unbounded and requires a size check.
    return prepare_lookup(cells) if by else cells.hint("broadcast")


def find_closest_cities(
    sites: DataFrame,
    rise: Rise,
    *,
    within: int | None = MAX_STEPS,
    k: int = 1,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Find the ``k`` nearest safe cities to each flooded place by grid distance, ignoring neighbourhoods.

    Returns:
        ``place_id``, ``people``, ``coarse`` and ``rank``, plus ``city_id``, ``residents``,
        ``city_coarse`` and ``distance``, which are null for unmatched places.
    """
    axial_sites = FLAT_GRID.as_sources(sites)
    flooded = axial_sites.filter(is_flooded(rise)).selectExpr(
        *by, "q", "r", "node_id AS place_id", "people", "coarse"
    )
    cities = axial_sites.filter(is_safe_city(rise)).selectExpr(
        *by,
        "q",
        "r",
        "node_id AS city_id",
        "people AS residents",
        "coarse AS city_coarse",
    )
    return nearest(
        flooded,
        cities,
        HEX_GRID_SPACE,
        key=["place_id"],
        ties=["city_id"],
        by=by,
        within=within,
        k=k,
        tolerance=tolerance,
    ).drop("q", "r")


def compute_neighbourhood_detours(sites: DataFrame, rise: int) -> DataFrame:
    """Find each flooded place's nearest city overall, and the extra steps to the nearest one in its neighbourhood."""
    axial_sites = FLAT_GRID.with_nearby(FLAT_GRID.as_sources(sites))
    flooded = axial_sites.filter(is_flooded(rise)).selectExpr(
        "q",
        "r",
        "coarse",
        "nearby",
        "node_id AS place_id",
        "explode(array(true, false)) AS anywhere",
    )
    cities = axial_sites.filter(is_safe_city(rise)).selectExpr(
        "q", "r", "coarse", "node_id AS city_id"
    )
    return (
        nearest(
            flooded,
            cities,
            HEX_GRID_SPACE,
            key=["place_id", "anywhere"],
            ties=["city_id"],
            zones=NEIGHBOURHOOD_FILTER,
        )
        .groupBy("place_id")
        .agg(
            *named_exprs(
                city_id="min(city_id) FILTER (WHERE anywhere)",
                city_distance="min(distance)",
                extra_steps="min(distance) FILTER (WHERE NOT anywhere) - min(distance)",
            )
        )
    )


def find_embarkation_harbours(sites: DataFrame, rise: int) -> DataFrame:
    """Return flooded places with a nearby harbour at least as close as any safe city, along with its ``harbour_id``.

    Nearby cells are always less than ``MAX_STEPS`` apart, so cities beyond that distance cannot affect the result.
    """
    axial_sites = FLAT_GRID.with_nearby(FLAT_GRID.as_sources(sites))
    search_kinds = "stack(2, 'city', true, 'harbour', false) AS (kind, anywhere)"
    flooded = axial_sites.filter(is_flooded(rise)).selectExpr(
        "q", "r", "coarse", "nearby", "node_id AS place_id", "people", search_kinds
    )
    refuges = axial_sites.filter(f"kind = 'harbour' OR {is_safe_city(rise)}").select(
        "q", "r", "coarse", "kind", "node_id"
    )
    matches = nearest(
        flooded,
        refuges,
        HEX_GRID_SPACE,
        key=["place_id"],
        ties=["node_id"],
        by=["kind"],
        zones=NEIGHBOURHOOD_FILTER,
        within=MAX_STEPS,
    )
    agg_exprs = named_exprs(
        harbour_id="min(node_id) FILTER (WHERE kind = 'harbour')",
        sails="min(distance) FILTER (WHERE kind = 'harbour') = min(distance)",
    )
    return (
        matches.groupBy("place_id", "people")
        .agg(*agg_exprs)
        .filter("sails")
        .drop("sails")
    )


def find_cities_by_expanding_ring(sites: DataFrame, rise: int) -> DataFrame:
    """Find each flooded place's nearest city within the smallest ring of coarse cells that contains one.

    The ring is not expanded iteratively. One search computes its radius as the distance to the nearest
    coarse cell with a city, and a second search is restricted to that radius.
    """
    axial_sites = FLAT_GRID.as_sources(sites)
    flooded = axial_sites.filter(is_flooded(rise)).selectExpr(
        "q", "r", "coarse", "node_id AS place_id"
    )
    cities = axial_sites.filter(is_safe_city(rise)).selectExpr(
        "q", "r", "coarse", "node_id AS city_id"
    )

    origin_cells = flooded.selectExpr(
        "coarse", *hexgrid.axial_coordinates("coarse", prefix="")
    ).distinct()
    city_cells = cities.selectExpr(
        "coarse AS occupied", *hexgrid.axial_coordinates("coarse", prefix="")
    ).distinct()
    nearest_cells = nearest(
        origin_cells,
        city_cells,
        HEX_GRID_SPACE,
        key=["coarse"],
        ties=["occupied"],
        within=hexgrid.MAX_COARSE_GRID_DISTANCE,
    )
    searches = flooded.join(
        prepare_lookup(
            nearest_cells.selectExpr("coarse", "greatest(distance, 1) AS ring")
        ),
        "coarse",
    )

    ring_filter = ZoneFilter(
        ["coarse"],
        f"{hexgrid.grid_distance('coarse', '_to_coarse')} <= ring",
        inputs=["ring"],
    )
    return nearest(
        searches,
        cities,
        HEX_GRID_SPACE,
        key=["place_id"],
        ties=["city_id"],
        zones=ring_filter,
    ).selectExpr(
        "place_id",
        "IF(city_id IS NULL, NULL, ring) AS ring",
        "city_id",
        "distance AS city_distance",
    )


def find_cities_by_great_circle(sites: DataFrame, rise: int) -> DataFrame:
    """Find each flooded place's nearest safe city by great-circle distance, in kilometres.

    The search uses chord distance, which gives the same ranking and needs no special cases for the poles or antimeridian.
    """
    position_exprs = [
        f"{value} AS {axis}"
        for axis, value in zip(UNIT_SPHERE_SPACE.axes, geodesy.unit_vector())
    ]
    flooded = sites.filter(is_flooded(rise)).selectExpr(
        "node_id AS place_id", *position_exprs
    )
    cities = sites.filter(is_safe_city(rise)).selectExpr(
        "node_id AS city_id", *position_exprs
    )
    return nearest(
        flooded, cities, UNIT_SPHERE_SPACE, key=["place_id"], ties=["city_id"]
    ).selectExpr(
        "place_id", "city_id", f"{geodesy.chord_to_km('distance')} AS distance_km"
    )


def find_nearest_high_ground(
    places: DataFrame, cell_floors: DataFrame, rise: int, within: int = MAX_STEPS
) -> DataFrame:
    """Find the nearest dry cell to each flooded place by grid distance, breaking ties by highest elevation."""
    cell_floors = stage(cell_floors)
    flooded = filter_by_cell_set(
        FLAT_GRID.with_cell(places), build_cell_set(cell_floors.filter(is_wet(rise)))
    )
    flooded = FLAT_GRID.as_sources(flooded).selectExpr("node_id AS place_id", "q", "r")
    dry = FLAT_GRID.as_sources(cell_floors.filter(is_dry(rise))).selectExpr(
        "cell AS dry", "cell_floor AS dry_floor", "q", "r"
    )
    matches = nearest(
        flooded,
        dry,
        HEX_GRID_SPACE,
        key=["place_id"],
        ties=["dry_floor DESC", "dry"],
        within=within,
    )
    return matches.selectExpr(
        "place_id", *hexgrid.axial_coordinates("dry"), "dry_floor", "distance"
    )


def find_facility_replacements(
    facilities: DataFrame, rise: int, within: int = MAX_STEPS
) -> DataFrame:
    """Match each flooded facility to the nearest dry facility with the same ``amenity``."""
    axial_facilities = FLAT_GRID.as_sources(stage(facilities))
    flooded = axial_facilities.filter(is_wet(rise)).selectExpr(
        "node_id AS facility_id", "amenity", "cell_floor", "q", "r"
    )
    dry = axial_facilities.filter(is_dry(rise)).selectExpr(
        "node_id AS replacement_id", "amenity", "q", "r"
    )
    matches = nearest(
        flooded,
        dry,
        HEX_GRID_SPACE,
        key=["facility_id"],
        ties=["replacement_id"],
        by=["amenity"],
        within=within,
    )
    return matches.select(
        "facility_id", "amenity", "cell_floor", "replacement_id", "distance"
    )
