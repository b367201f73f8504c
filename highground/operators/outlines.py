"""Point-in-polygon join of land points to settlement and island outlines, using the even-odd rule.

Each outline is indexed on a square grid whose resolution depends on its extent and detail. A square stores the edges
that touch it and the crossing parity of an eastward ray against all other edges. Each point is joined to its square on
every grid in use, so it is tested against a few edges near a boundary and none in the interior. Counts are aggregated
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions.hexgrid import cell_key
from highground.functions.rise import is_wet
from highground.functions.sql import double, named_exprs
from highground.operators.cell_sets import build_cell_set, filter_by_cell_set
from highground.operators.elements import select_node_positions
from highground.operators.grids import HAS_COORDINATES
from highground.operators.staging import (
    broadcast_if_small,
    can_broadcast,
    row_size_expr,
    stage,
    stage_and_measure,
)
from highground.operators.terrain import IS_LAND

# A grid has 2 ** level squares per degree. Each outline uses the finest grid on which it spans at most MAX_SQUARES,
MAX_SQUARES = 8
# or on which it and its edges' bounding boxes together cover about SQUARES_PER_EDGE squares per edge.
SQUARES_PER_EDGE = 4
MAX_GRID_LEVEL = 8
# Finest level of the bitmap that marks where each grid has squares: about 23 MB for all grids worldwide.
PATCH_LEVEL = 4
# A square with more edges than this is split into chunks, one row each.
EDGES_PER_CHUNK = 256
# Node ids are hashed into a bitmap of this many bits, which caps it at 16 MiB regardless of map size.
NODE_SLOTS = 2**26


def compute_outline_flooding(
    elements: DataFrame, points: DataFrame, rise: int, pack_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Compute ``land_points``, ``flooded_points`` and ``lowest_elevation`` inside each closed way with a place tag."""
    ways = elements.filter("type = 'way' AND tags['place'] IS NOT NULL").selectExpr(
        "id AS way_id", "nds.ref AS refs"
    )
    outlines = stage(
        ways.filter(
            "size(refs) >= 4 AND get(refs, 0) = try_element_at(refs, -1)"
        ).distinct()
    )
    squares = _squares(_build_edges(outlines, elements), pack_edges)

    crossing_lon = "edge.lon + (lat - edge.lat) * (edge.next_lon - edge.lon) / (edge.next_lat - edge.lat)"
    is_crossed = (
        f"IF((edge.lat > lat) = (edge.next_lat > lat), false, lon < {crossing_lon})"
    )
    is_odd = f"aggregate(edges, odd_beyond, (odd, edge) -> odd != ({is_crossed} != (lat < edge.exit_lat)))"
    # A point's crossing parity is the XOR over its chunks (``pack``). Single-chunk squares need no grouping by position.
    chunk_stats = (
        _join_points_to_squares(
            points.filter(f"{HAS_COORDINATES} AND {IS_LAND}").select(
                "lat", "lon", "elevation"
            ),
            squares,
        )
        .selectExpr("* EXCEPT (edges)", f"coalesce({is_odd}, odd_beyond) AS odd")
        .groupBy(
            "way_id",
            "pack",
            "odd",
            *named_exprs(
                at_lat="IF(pack >= 0, lat, NULL)", at_lon="IF(pack >= 0, lon, NULL)"
            ),
        )
        .agg(
            *named_exprs(
                land="count(*)",
                flooded=f"count_if({is_wet(rise, 'elevation')})",
                lowest="min(elevation)",
            )
        )
    )
    odd_chunk_aggs = {
        name: f"max(IF(odd, {name}, NULL))" for name in ("land", "flooded", "lowest")
    }
    inside_stats = (
        chunk_stats.groupBy("way_id", "at_lat", "at_lon")
        .agg(*named_exprs(odd_packs="count_if(odd)", **odd_chunk_aggs))
        .filter("odd_packs % 2 = 1")
    )
    agg_exprs = named_exprs(
        land_points="coalesce(sum(land), 0)",
        flooded_points="coalesce(sum(flooded), 0)",
        lowest_elevation="min(lowest)",
    )
    return (
        inside_stats.unionByName(outlines.select("way_id"), allowMissingColumns=True)
        .groupBy("way_id")
        .agg(*agg_exprs)
    )


def _join_points_to_squares(points: DataFrame, squares: DataFrame) -> DataFrame:
    """Join each point to the squares that contain it, across all grid levels."""
    squares = squares.selectExpr(
        "* EXCEPT (level, row, col)", *_square_key_exprs("row", "col")
    )
    squares, metrics = stage_and_measure(
        squares, size=f"sum({row_size_expr(squares)})", levels="collect_set(level)"
    )
    grids = ", ".join(f"({level}, {double(2**level)})" for level in metrics["levels"])
    probes = points.selectExpr(
        "*", f"inline(CAST(array({grids}) AS ARRAY<STRUCT<level: INT, scale: DOUBLE>>))"
    )
    probes = probes.selectExpr(
        *points.columns, *_square_key_exprs("floor(lat * scale)", "floor(lon * scale)")
    )
    if not can_broadcast(squares, metrics["size"]):
        # The points must be shuffled, so prefilter each one to the grids that have a square nearby.
        row, col = (
            f"shiftright({axis}, greatest(level - {PATCH_LEVEL}, 0))"
            for axis in ("row", "col")
        )
        patch_key = cell_key(cell_key("level", row), col)
        probes = filter_by_cell_set(
            probes, build_cell_set(squares, patch_key), patch_key
        )
    projection = (
        "* EXCEPT (level, row, col)",
        f"{cell_key('col', 'row')} * 256 + level AS square",
    )
    return probes.selectExpr(*projection).join(
        broadcast_if_small(squares.selectExpr(*projection), metrics["size"]), "square"
    )


def _square_key_exprs(row: str, col: str) -> tuple[str, str, str]:
    """Return select expressions for a square's key, with types narrow enough to pack into one bigint for fast lookups."""
    return (
        "CAST(level AS TINYINT) AS level",
        f"try_cast({row} AS SMALLINT) AS row",
        f"try_cast({col} AS INT) AS col",
    )


def _build_edges(outlines: DataFrame, elements: DataFrame) -> DataFrame:
    """Build each outline's edges from its nodes that have coordinates, adding its grid ``level`` and ``scale``."""
    way_nodes = outlines.selectExpr("way_id", "posexplode(refs) AS (position, node_id)")
    # Most nodes are not on an outline, so the bitmap filters them out during the scan. The join removes false positives.
    slot = f"pmod(node_id, {NODE_SLOTS})"
    nodes = filter_by_cell_set(
        select_node_positions(elements),
        build_cell_set(way_nodes, slot, at_most=NODE_SLOTS // 64),
        slot,
    )
    ordered_window = "OVER (PARTITION BY way_id ORDER BY position)"
    way_window = "OVER (PARTITION BY way_id)"
    extent = f"greatest(max(lat) {way_window} - min(lat) {way_window}, max(lon) {way_window} - min(lon) {way_window})"
    edge_box_area = (
        f"sum(pow(greatest(abs(next_lat - lat), abs(next_lon - lon)), 2)) {way_window}"
    )
    scale_by_size = f"try_divide({MAX_SQUARES}, {extent})"
    scale_by_detail = f"sqrt(try_divide({SQUARES_PER_EDGE} * count(*) {way_window}, pow({extent}, 2) + {edge_box_area}))"
    return (
        way_nodes.join(nodes, "node_id")
        .selectExpr(
            "way_id",
            "lat",
            "lon",
            *(
                f"coalesce(lead({axis}) {ordered_window}, first({axis}) {ordered_window}) AS next_{axis}"
                for axis in ("lat", "lon")
            ),
        )
        .filter("lat != next_lat OR lon != next_lon")
        .selectExpr(
            "*",
            f"least(floor(log2(greatest({scale_by_size}, {scale_by_detail}))), {MAX_GRID_LEVEL}) AS level",
        )
        .selectExpr("*", "pow(2, level) AS scale")
    )


def _squares(edges: DataFrame, pack_edges: int) -> DataFrame:
    """Build each outline's boundary squares, which its ``edges`` touch, and its interior squares, which have no edges.

    ``odd_beyond`` is true if an odd number of the edges entirely east of a square cross the top of its ``row``.
    A closed outline crosses that line an even number of times, so counting the remaining edges gives the same parity.
    To keep rows narrow, ``edges`` is null for interior squares, and ``pack`` is -1 unless the square has multiple chunks.
    """
    per_grid_row = "PARTITION BY way_id, row"
    return (
        _build_border_squares(edges, pack_edges)
        .selectExpr(
            "*",
            f"count(*) OVER ({per_grid_row} ORDER BY border RANGE CURRENT ROW) AS packs",
            f"sum(through_top) OVER ({per_grid_row} ORDER BY border) % 2 = 1 AS odd",
            f"lead(border) OVER ({per_grid_row} ORDER BY border, pack DESC) AS next_border",
        )
        .selectExpr(
            "*",
            "explode(sequence(border, IF(odd, greatest(next_border - 1, border), border))) AS col",
        )
        .selectExpr(
            "way_id",
            "level",
            "row",
            "col",
            "odd AND pack = 0 AS odd_beyond",
            "IF(col = border AND packs > 1, pack, -1) AS pack",
            "IF(col = border, edges, NULL) AS edges",
        )
    )


def _build_border_squares(edges: DataFrame, pack_edges: int) -> DataFrame:
    """Group ``edges`` into chunks by the squares (``row``, column ``border``) that their bounding boxes touch.

    ``through_top`` counts the edges whose west end is in that column and that cross the top of the row.

    East of the square, a chain of edges crosses a ray and the top of the row with the same parity, unless it ends
    between the two. It can only end at one of the square's own edges, which records that latitude as ``exit_lat``.
    """
    edge_squares = edges.selectExpr(
        "*",
        "floor(least(lon, next_lon) * scale) AS west",
        "floor(greatest(lon, next_lon) * scale) AS east",
        "floor(greatest(lat, next_lat) * scale) AS north",
        "IF(lon > next_lon, lat, next_lat) AS east_lat",
        "explode(sequence(floor(lat * scale), floor(next_lat * scale))) AS row",
    ).selectExpr("*", "explode(sequence(west, east)) AS border")
    exit_lat = (
        "IF(east > border AND floor(east_lat * scale) = row, east_lat, double('-inf'))"
    )
    per_square = "PARTITION BY way_id, row, border"
    return (
        edge_squares.selectExpr(
            "*", f"struct(lat, lon, next_lat, next_lon, {exit_lat} AS exit_lat) AS edge"
        )
        .selectExpr(
            "*",
            f"(row_number() OVER ({per_square} ORDER BY edge) - 1) DIV {pack_edges} AS pack",
        )
        .groupBy("way_id", "level", "row", "border", "pack")
        .agg(
            *named_exprs(
                edges="collect_list(edge)",
                through_top="count_if(border = west AND row < north)",
            )
        )
    )
