"""Shortest paths and traffic loads within one partition of the road network."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa


def settle_piece(segments: pa.Table, known: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra from the ``known`` nodes.

    Each reachable node is labelled with its minimum ``metres``, with ties broken by the lowest ``city_id``.
    ``improved`` flags the known nodes whose label decreased or was previously null.
    """
    adjacency = defaultdict(list)
    for src, dst, metres in _rows(segments, "one", "other", "metres"):
        adjacency[src].append((dst, metres))
        adjacency[dst].append((src, metres))
    previous = {
        node: (metres, city)
        for node, metres, city in _rows(known, "node_id", "metres", "city_id")
    }
    heap = sorted(
        (metres, city, node)
        for node, (metres, city) in previous.items()
        if metres is not None
    )
    labels = {}
    while heap:
        metres, city, node = heapq.heappop(heap)
        if node not in labels:
            labels[node] = metres, city
            for neighbour, length in adjacency[node]:
                if neighbour not in labels:
                    heapq.heappush(heap, (metres + length, city, neighbour))
    result = _to_arrow_table(
        [(node, *label) for node, label in labels.items()],
        "node_id",
        "metres",
        "city_id",
    )
    improved = pa.array(
        [previous.get(node, label) != label for node, label in labels.items()],
        pa.bool_(),
    )
    return result.append_column("improved", improved)


def carry_through_piece(moves: pa.Table, loads: pa.Table) -> pa.Table:
    """Propagate the ``places`` and ``evacuees`` counts in ``loads`` along ``moves`` until they leave the partition.

    Returns:
        The load on each edge used. ``next_piece`` is set only when the edge crosses into another partition.
    """
    places, evacuees = (
        defaultdict(int, _rows(loads, "node_id", name))
        for name in ("places", "evacuees")
    )
    flows = []
    # Every edge leads closer to a city, so descending distance is a topological order: a node's inflow is complete
    # before the node is processed.
    sorted_moves = moves.sort_by([("metres", "descending")])
    for node, next_node, piece, next_piece in _rows(
        sorted_moves, "node_id", "next_id", "piece", "next_piece"
    ):
        if node in places:
            flows.append(
                (
                    node,
                    next_node,
                    places[node],
                    evacuees[node],
                    None if next_piece == piece else next_piece,
                )
            )
            places[next_node] += places[node]
            evacuees[next_node] += evacuees[node]
    return _to_arrow_table(
        flows, "from_node_id", "to_node_id", "places", "evacuees", "next_piece"
    )


def _rows(table: pa.Table, *columns: str) -> zip:
    return zip(*(table[name].to_pylist() for name in columns))


def _to_arrow_table(rows: list[tuple], *columns: str) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(columns)
        }
    )
