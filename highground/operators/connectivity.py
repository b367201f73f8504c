"""Analyses based on cell adjacency, such as flood propagation and overland routing.

``places`` is the output of :func:`highground.operators.elements.places`, and ``points`` holds raw elevation points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions import hexgrid
from highground.functions.rise import is_dry, is_wet
from highground.functions.sql import named_exprs
from highground.kernels import tiles
from highground.operators.flooding import (
    CELL_FLOOR_EXPR,
    cell_floors,
    assign_points_to_cells,
)
from highground.operators.grids import FLAT_GRID
from highground.operators.regions import label_connected_regions
from highground.operators.spreading import spread
from highground.operators.staging import prepare_lookup, stage
from highground.operators.terrain import NO_DATA
from highground.operators.tiling import TILE_SIDE

_HAS_SEA_EXPR = "bool_or(surface <=> 'sea')"
_ROUTE_COLUMN_TYPES = {"moves": "int", "origin": "bigint"}


def low_zones(
    places: DataFrame, points: DataFrame, rise: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the contiguous zones of cells at or below the rise, with the size and population of each."""
    cells = _aggregate_inhabited_cells(
        FLAT_GRID.with_cell(places), points, evacuees="coalesce(sum(people), 0)"
    )
    return (
        label_connected_regions(cells.filter(is_wet(rise)), tile_side)
        .groupBy(*named_exprs(zone="region"))
        .agg(
            *named_exprs(
                cells="count(*)",
                lowest_floor="min(cell_floor)",
                places="sum(places)",
                evacuees="sum(evacuees)",
            )
        )
        .selectExpr(*hexgrid.axial_coordinates("zone"), "* EXCEPT (zone)")
    )


def marooned_places(
    places: DataFrame, points: DataFrame, rise: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the places that stay dry but are on an island with no safe city."""
    places = stage(FLAT_GRID.with_cell(places))
    cells = _aggregate_inhabited_cells(places, points, cities="count_if(kind = 'city')")
    dry_cells = label_connected_regions(cells.filter(is_dry(rise)), tile_side)
    islands = (
        dry_cells.groupBy("region")
        .agg(
            *named_exprs(
                island_cells="count(*)", cut_off="sum(cities) = 0 AND sum(places) > 0"
            )
        )
        .filter("cut_off")
    )
    isolated_cells = (
        dry_cells.filter("places > 0")
        .join(prepare_lookup(islands), "region")
        .select("cell", "region", "island_cells")
    )
    return places.join(prepare_lookup(isolated_cells), "cell").selectExpr(
        "node_id AS place_id",
        "people",
        *hexgrid.axial_coordinates("region", "island_"),
        "island_cells",
    )


def sea_reach(
    places: DataFrame, points: DataFrame, rise: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return whether each flooded place is reachable from the sea through flooded cells, and in how many ``hops``."""
    places = stage(FLAT_GRID.with_cell(places))
    flooded_cells = (
        _aggregate_inhabited_cells(places, points, sea=_HAS_SEA_EXPR)
        .filter(is_wet(rise))
        .selectExpr("cell", "places > 0 AS wanted", "IF(sea, 0L, NULL) AS start")
    )
    return places.join(
        prepare_lookup(
            spread(flooded_cells, tiles.fewest_moves, _ROUTE_COLUMN_TYPES, tile_side)
        ),
        "cell",
    ).selectExpr("node_id AS place_id", "moves IS NOT NULL AS reached", "moves AS hops")


def onset_rises(
    places: DataFrame, points: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the minimum rise at which the sea can cross the terrain to each place with a known ``cell_floor``."""
    places = stage(FLAT_GRID.with_cell(places))
    terrain_cells = (
        _aggregate_inhabited_cells(places, points, sea=_HAS_SEA_EXPR)
        .filter("cell_floor IS NOT NULL")
        .selectExpr("cell", "places > 0 AS wanted", "cell_floor", "sea")
    )
    crests = spread(terrain_cells, tiles.lowest_crest, {"crest": "int"}, tile_side)
    return places.join(prepare_lookup(crests), "cell").selectExpr(
        "node_id AS place_id", "cell_floor", "IF(crest < 0, 0, crest) AS onset_rise"
    )


def overland_routes(
    places: DataFrame, points: DataFrame, rise: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Find the safe city that each flooded place can reach in the fewest ``moves`` over present-day land."""
    places = stage(FLAT_GRID.with_cell(places))
    min_city_id_expr = "min(node_id) FILTER (WHERE kind = 'city')"
    passable_cells = (
        _aggregate_inhabited_cells(
            places, points, land="bool_or(surface = 'land')", city=min_city_id_expr
        )
        .selectExpr(
            "cell",
            "land",
            f"coalesce(places > 0 AND {is_wet(rise)}, false) AS wanted",
            f"IF({is_dry(rise)}, city, NULL) AS start",
        )
        .filter("land OR wanted OR start IS NOT NULL")
        .drop("land")
    )
    return places.join(
        prepare_lookup(
            spread(passable_cells, tiles.fewest_moves, _ROUTE_COLUMN_TYPES, tile_side)
        ),
        "cell",
    ).selectExpr("node_id AS place_id", "origin AS city_id", "moves")


def fill_elevation_voids(points: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Interpolate elevations for cells with no valid ``cell_floor``, filling each void layer by layer from its edge."""
    cells = (
        cell_floors(points)
        .selectExpr("cell", f"nullif(cell_floor, {NO_DATA}) AS cell_floor")
        .selectExpr("*", "cell_floor IS NULL AS wanted")
    )
    return spread(
        cells, tiles.fill_inward, {"layer": "int", "height": "double"}, tile_side
    ).selectExpr(
        *hexgrid.axial_coordinates("cell"),
        "height AS filled_elevation",
        "layer AS fill_round",
    )


def _aggregate_inhabited_cells(
    places: DataFrame, points: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Aggregate places and points by cell in one shuffle: ``cell_floor``, a count of ``places`` and any extra aggregates."""
    return (
        assign_points_to_cells(points)
        .unionByName(places, allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            *named_exprs(
                cell_floor=CELL_FLOOR_EXPR, places="count(node_id)", **extra_aggregates
            )
        )
    )
