"""Connected components of a document graph, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions.sql import named_exprs
from highground.operators.staging import (
    StagingScope,
    broadcast_if_small,
    stage_as_table,
)

BYTES_PER_EDGE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the smallest id reachable from each id over ``doc_id``-``other_id`` edges, as ``component_id``.

    The smallest id of each component gets no row. The number of iterations is logarithmic in the length of the
    longest chain. Node degree is unrestricted, since edges are only combined through aggregations and joins.
    """
    edges = edges.filter("doc_id != other_id")
    edges = edges.selectExpr(
        "greatest(doc_id, other_id) AS high", "least(doc_id, other_id) AS low"
    )
    with StagingScope() as staging:
        while True:
            edges = staging.stage("links", edges.distinct())
            symmetric_edges = edges.selectExpr(
                "stack(2, high, low, low, high) AS (node, other)"
            )
            nodes = symmetric_edges.groupBy("node").agg(
                *named_exprs(
                    least="min(other)",
                    lower="count_if(other < node)",
                    higher="count_if(other > node)",
                )
            )
            nodes, metrics = staging.stage_and_measure(
                "nodes",
                nodes.filter("lower > 0"),
                count="count(*)",
                unsettled="count_if(lower + higher > 1)",
            )
            if not metrics["unsettled"]:
                return stage_as_table(
                    edges.selectExpr("high AS doc_id", "low AS component_id")
                )
            estimated_bytes = BYTES_PER_EDGE * metrics["count"]

            # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
            min_neighbours = broadcast_if_small(
                nodes.selectExpr("node AS low", "least"), estimated_bytes
            )
            large_star_edges = edges.join(min_neighbours, "low", "left").selectExpr(
                "high", "coalesce(least, low) AS low"
            )
            large_star_edges = staging.stage("handed", large_star_edges)
            # Small-star: connect each node and its smaller neighbours to the smallest of them.
            min_neighbours = staging.stage(
                "least",
                large_star_edges.groupBy("high").agg(*named_exprs(least="min(low)")),
            )
            joined = large_star_edges.join(
                broadcast_if_small(min_neighbours, estimated_bytes), "high"
            )
            edges = joined.selectExpr(
                "IF(low = least, high, low) AS high", "least AS low"
            )
