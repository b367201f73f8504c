"""Shortest evacuation routes from each flooded place to a safe city over unflooded roads.

Road segments are spatially partitioned into subgraphs of bounded size, identified by the ``piece`` column. Each
iteration solves whole partitions locally, then exchanges labels on shared boundary nodes. Only partitions that received
a better label are recomputed, so the iteration count scales with the partitions a route crosses, not its segments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from highground.functions import hexgrid
from highground.functions.spaces import HEX_GRID_SPACE
from highground.functions.sql import named_exprs
from highground.kernels.roads import carry_through_piece, settle_piece
from highground.operators.flooding import (
    is_flooded,
    is_safe_city,
    get_places_with_floors,
)
from highground.operators.nearest import nearest
from highground.operators.ranking import first_per_key
from highground.operators.roads import build_road_segments
from highground.operators.staging import (
    ResultCollector,
    StagingScope,
    broadcast_if_small,
    stage_as_table,
)
from highground.operators.tiling import TILE_SIDE, group_for_kernel

MAX_ENTRY_STEPS = 25

_LABELS_SCHEMA = "node_id bigint, metres bigint, city_id bigint, improved boolean"
_TRAFFIC_SCHEMA = (
    "from_node_id bigint, to_node_id bigint, places bigint, evacuees bigint"
)


@dataclass(frozen=True)
class NetworkPartitioning:
    """Partitioning settings for the road network. They do not affect results.

    The network is partitioned by tile, and tiles with more than ``segments`` segments are split further by way ID.
    """

    tile_side: int = TILE_SIDE
    segments: int = 500_000


def routes_to_safety(
    elements: DataFrame,
    points: DataFrame,
    rise: int,
    pieces: NetworkPartitioning = NetworkPartitioning(),
) -> DataFrame:
    """Return each flooded ``place_id`` with its ``entry_id``, nearest safe ``city_id`` by road and ``route_metres``."""
    with StagingScope() as staging:
        _, entries, labels = _compute_shortest_paths(
            elements, points, rise, pieces, staging
        )
        routes = entries.filter("NOT is_city").join(labels, "node_id", "left")
        return stage_as_table(
            routes.selectExpr(
                "place_id", "node_id AS entry_id", "city_id", "metres AS route_metres"
            )
        )


def evacuation_traffic(
    elements: DataFrame,
    points: DataFrame,
    rise: int,
    pieces: NetworkPartitioning = NetworkPartitioning(),
) -> DataFrame:
    """Count the ``places`` and ``evacuees`` routed over each directed edge from ``from_node_id`` to ``to_node_id``.

    Routes merge but never diverge, so loads are accumulated downstream without materializing individual routes.
    """
    traffic = ResultCollector(elements.sparkSession, _TRAFFIC_SCHEMA)
    sum_exprs = named_exprs(places="sum(places)", evacuees="sum(evacuees)")
    with StagingScope() as staging:
        segments, entries, labels = _compute_shortest_paths(
            elements, points, rise, pieces, staging
        )
        next_hops = _compute_next_hops(
            segments, staging.stage("labels", labels), staging
        )
        origins = entries.filter("NOT is_city AND people > 0").selectExpr(
            "node_id", "1 AS places", "people AS evacuees"
        )
        first_hops = origins.join(next_hops, "node_id")
        loads = first_hops.groupBy(*named_exprs(node_id="node_id", piece="piece")).agg(
            *sum_exprs
        )
        active_hops = next_hops
        while True:
            cogrouped = group_for_kernel(active_hops, "piece").cogroup(
                group_for_kernel(loads, "piece")
            )
            edge_loads = cogrouped.applyInArrow(
                carry_through_piece, f"{_TRAFFIC_SCHEMA}, next_piece bigint"
            )
            edge_loads, metrics = staging.stage_and_measure(
                "carried", edge_loads, handed_on="count(next_piece)"
            )
            traffic.add(edge_loads)
            if not metrics["handed_on"]:
                return (
                    traffic.read().groupBy("from_node_id", "to_node_id").agg(*sum_exprs)
                )
            outbound_loads = edge_loads.filter("next_piece IS NOT NULL")
            loads = outbound_loads.groupBy(
                *named_exprs(node_id="to_node_id", piece="next_piece")
            ).agg(*sum_exprs)
            active_hops = _filter_to_partitions(next_hops, loads, metrics["handed_on"])


def _compute_shortest_paths(
    elements: DataFrame,
    points: DataFrame,
    rise: int,
    pieces: NetworkPartitioning,
    staging: StagingScope,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the dry segments, the entry nodes of flooded places and safe cities, and the labels of reachable nodes."""
    segments = _build_dry_segments(elements, points, rise, pieces, staging)
    endpoints = segments.selectExpr(
        "piece", "stack(2, one, one_cell, other, other_cell) AS (node_id, cell)"
    )
    entries = _find_entry_nodes(
        get_places_with_floors(elements, points), endpoints, rise, staging
    )

    # Labels enter a partition only through boundary nodes: city entry nodes and nodes shared between partitions.
    cities = entries.filter("is_city AND node_id IS NOT NULL").selectExpr(
        "node_id", "place_id AS city_id"
    )
    boundary_nodes = (
        endpoints.unionByName(cities, allowMissingColumns=True)
        .groupBy("node_id")
        .agg(*named_exprs(pieces="collect_set(piece)", city_id="min(city_id)"))
        .filter("size(pieces) > 1 OR city_id IS NOT NULL")
        .selectExpr(
            "*",
            "IF(city_id IS NULL, NULL, 0L) AS metres",
            "city_id IS NOT NULL AS improved",
        )
    )
    while True:
        boundary_nodes, metrics = staging.stage_and_measure(
            "gates", boundary_nodes, stale="sum(IF(improved, size(pieces), 0))"
        )
        seed_labels = boundary_nodes.selectExpr(
            "* EXCEPT (pieces)", "explode(pieces) AS piece"
        )
        if not metrics["stale"]:
            return (
                segments,
                entries,
                _solve_partitions(segments, seed_labels).drop("improved").distinct(),
            )
        stale_inputs = [
            _filter_to_partitions(df, seed_labels.filter("improved"), metrics["stale"])
            for df in (segments, seed_labels)
        ]
        boundary_nodes = (
            boundary_nodes.selectExpr("* EXCEPT (improved)", "false AS improved")
            .unionByName(
                _solve_partitions(*stale_inputs).filter("improved"),
                allowMissingColumns=True,
            )
            .groupBy("node_id")
            .agg(
                *named_exprs(
                    pieces="max(pieces)",
                    best="min(struct(metres, city_id, improved)) FILTER (WHERE metres >= 0)",
                )
            )
            .select("node_id", "pieces", "best.*")
        )


def _build_dry_segments(
    elements: DataFrame,
    points: DataFrame,
    rise: int,
    pieces: NetworkPartitioning,
    staging: StagingScope,
) -> DataFrame:
    """Return dry segments with endpoints ``one`` and ``other``, their cells, integer ``metres`` and partition ``piece``."""
    dry_segments = build_road_segments(elements, points, rise).filter("NOT flooded")
    dry_segments = dry_segments.selectExpr(
        "here.node_id AS one",
        "here.cell AS one_cell",
        "ahead.node_id AS other",
        "ahead.cell AS other_cell",
        "greatest(CAST(round(km * 1000) AS BIGINT), 1) AS metres",
        f"{hexgrid.cell_to_block('here.cell', pieces.tile_side)} AS tile",
        "way_id",
    )
    dry_segments = staging.stage("segments", dry_segments)
    oversized_tiles = (
        dry_segments.groupBy("tile")
        .agg(*named_exprs(parts=f"ceil(count(*) / {pieces.segments})"))
        .filter("parts > 1")
    )
    oversized_tiles, metrics = staging.stage_and_measure(
        "crowded", oversized_tiles, size="16 * count(*)"
    )
    return dry_segments.join(
        broadcast_if_small(oversized_tiles, metrics["size"]), "tile", "left"
    ).selectExpr(
        "* EXCEPT (tile, way_id, parts)",
        "xxhash64(tile, pmod(xxhash64(way_id), parts)) AS piece",
    )


def _find_entry_nodes(
    places: DataFrame, endpoints: DataFrame, rise: int, staging: StagingScope
) -> DataFrame:
    """Return ``place_id``, ``people``, ``is_city`` and the nearest road ``node_id`` within ``MAX_ENTRY_STEPS``."""
    terminals = places.filter(f"{is_flooded(rise)} OR {is_safe_city(rise)}").selectExpr(
        "node_id AS place_id",
        "people",
        f"{is_safe_city(rise)} AS is_city",
        *hexgrid.axial_coordinates("cell", prefix=""),
    )
    candidate_nodes = endpoints.groupBy("cell").agg(
        *named_exprs(node_id="min(node_id)")
    )
    candidate_nodes = candidate_nodes.selectExpr(
        "node_id", *hexgrid.axial_coordinates("cell", prefix="")
    )
    terminals = staging.stage("parties", terminals)
    candidate_nodes = staging.stage("firsts", candidate_nodes)
    matches = nearest(
        terminals,
        candidate_nodes,
        HEX_GRID_SPACE,
        key=["place_id"],
        ties=["node_id"],
        within=MAX_ENTRY_STEPS,
    )
    return staging.stage(
        "entries", matches.select("place_id", "people", "is_city", "node_id")
    )


def _filter_to_partitions(
    df: DataFrame, partitions: DataFrame, max_partitions: int
) -> DataFrame:
    return df.join(
        broadcast_if_small(partitions.select("piece").distinct(), 8 * max_partitions),
        "piece",
        "left_semi",
    )


def _solve_partitions(segments: DataFrame, seed_labels: DataFrame) -> DataFrame:
    edges = group_for_kernel(
        segments.select("piece", "one", "other", "metres"), "piece"
    )
    return edges.cogroup(group_for_kernel(seed_labels, "piece")).applyInArrow(
        settle_piece, _LABELS_SCHEMA
    )


def _compute_next_hops(
    segments: DataFrame, labels: DataFrame, staging: StagingScope
) -> DataFrame:
    """Return each node's next hop on a shortest path as ``next_id``, breaking ties by the smallest ID.

    ``next_piece`` is the partition that contains the following hop.
    """
    directed_edges = segments.selectExpr(
        "piece",
        "metres AS length",
        "stack(2, one, other, other, one) AS (node_id, next_id)",
    )
    next_labels = labels.selectExpr(
        "node_id AS next_id", "metres AS left_to_go", "city_id AS next_city_id"
    )
    path_edges = directed_edges.join(labels, "node_id").join(next_labels, "next_id")
    path_edges = path_edges.filter(
        "metres = length + left_to_go AND city_id = next_city_id"
    )
    next_hops = first_per_key(path_edges, ["node_id"], ["next_id", "piece"]).select(
        "node_id", "next_id", "metres", "piece"
    )
    next_hops = staging.stage("moves", next_hops)
    next_partitions = next_hops.selectExpr("node_id AS next_id", "piece AS next_piece")
    return staging.stage("moves", next_hops.join(next_partitions, "next_id", "left"))
