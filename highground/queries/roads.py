"""Road evacuation queries. Routes use an undirected graph of the segments with no flooded endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.operators.routing import evacuation_traffic, routes_to_safety
from highground.rules import DEFAULT_RISE
from highground.sources.readers import InputTables


def road_route_to_safety(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find the nearest safe city for each flooded place by shortest path over dry roads.

    Places and cities are snapped to an entry node: the nearest node of a dry segment within 25 grid steps.
    Segment lengths are in whole metres, with a minimum of one. All ties go to the smallest id.

    Returns:
        ``place_id``, ``entry_id`` if there is an entry node, and ``city_id`` and ``route_metres`` if a route exists.
    """
    tables = InputTables(spark, data_dir)
    return routes_to_safety(tables.elements, tables.points, rise)


def road_evacuation_traffic(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Count the evacuees routed over each dry road segment to identify bottlenecks.

    Every flooded place with people follows its ``road_route_to_safety`` route. If there are several shortest
    paths, the next hop is the node with the smallest id.

    Returns:
        One row per directed edge from ``from_node_id`` to ``to_node_id``, with the number of ``places`` routed
        over it and their total ``evacuees``.
    """
    tables = InputTables(spark, data_dir)
    return evacuation_traffic(tables.elements, tables.points, rise)
