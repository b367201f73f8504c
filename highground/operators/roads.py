"""Build road segments and identify the roads flooded by a given sea-level rise."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions.geodesy import great_circle_km
from highground.functions.sql import named_exprs
from highground.operators.cell_sets import with_membership_flag
from highground.operators.elements import select_node_positions
from highground.operators.flooding import wet_cells
from highground.operators.grids import FLAT_GRID

SEGMENTS_PER_CHUNK = 1024


def build_road_segments(elements: DataFrame, points: DataFrame, rise: int) -> DataFrame:
    """Build one segment per pair of consecutive road nodes that both have coordinates.

    Each row has ``way_id``, the endpoints ``here`` and ``ahead``, ``km`` and ``flooded`` (true if either endpoint is).

    Nodes are looked up with a single equi-join, so Spark can split skewed partitions when many ways share a node.
    They are then paired by a window over chunks of each road, which overlap at their end nodes. Among duplicate rows
    for a position, only the last is followed by the next position, so no separate deduplication pass is needed.
    """
    way_nodes = (
        elements.filter("type = 'way' AND tags['highway'] IS NOT NULL")
        .selectExpr("id AS way_id", "nds.ref AS refs")
        .distinct()
        .selectExpr("way_id", "posexplode(refs) AS (position, node_id)")
        .join(select_node_positions(elements), "node_id")
    )
    chunk_ids = f"sequence(floor((position - 1) / {SEGMENTS_PER_CHUNK}), floor(position / {SEGMENTS_PER_CHUNK}))"
    return (
        with_membership_flag(
            FLAT_GRID.with_cell(way_nodes), wet_cells(points, rise), "wet"
        )
        .selectExpr(
            "way_id",
            "struct(position, node_id, cell, lat, lon, wet) AS here",
            f"explode({chunk_ids}) AS part",
        )
        .selectExpr(
            "*",
            "lead(here) OVER (PARTITION BY way_id, part ORDER BY here.position) AS ahead",
        )
        .filter("ahead.position = here.position + 1")
        .selectExpr(
            "* EXCEPT (part)",
            f"{great_circle_km('here.lat', 'here.lon', 'ahead.lat', 'ahead.lon')} AS km",
            "here.wet OR ahead.wet AS flooded",
        )
    )


def compute_road_flooding(
    elements: DataFrame, points: DataFrame, rise: int
) -> DataFrame:
    """Compute total and flooded segment counts and lengths in kilometres for each road with a flooded segment."""
    agg_exprs = named_exprs(
        segments="CAST(count(*) AS INT)",
        flooded_segments="CAST(count_if(flooded) AS INT)",
        length_km="sum(km)",
        flooded_km="sum(km) FILTER (WHERE flooded)",
    )
    return (
        build_road_segments(elements, points, rise)
        .groupBy("way_id")
        .agg(*agg_exprs)
        .filter("flooded_segments > 0")
    )
