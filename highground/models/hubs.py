"""Locate staging hubs with population-weighted k-means over flooded places."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from highground.functions.sql import double, named_exprs
from highground.models.fitting import with_features
from highground.operators.flooding import is_flooded
from highground.operators.staging import stage, stage_and_measure

LatLon = tuple[float, float]

# Stop iterating once moving the hubs to their cluster means would reduce the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005


def cluster_hubs(
    places: DataFrame, rise: int, num_hubs: int = 20, seed: int = 0
) -> DataFrame:
    """Assign each populated flooded place to its nearest ``hub``, numbered from 1, south to north.

    Produces ``num_hubs`` non-empty clusters, or one per distinct position if there are fewer positions.
    """
    flooded = stage(
        places.filter(f"people > 0 AND {is_flooded(rise)}").select(
            "node_id", "lat", "lon", "people"
        )
    )
    positions = flooded.groupBy("lat", "lon").agg(
        *named_exprs(weight="CAST(sum(people) AS DOUBLE)")
    )
    positions, counts = stage_and_measure(positions, positions="count(*)")
    if counts["positions"] <= num_hubs:
        centroids = [(row.lat, row.lon) for row in positions.take(num_hubs)] or [
            (0.0, 0.0)
        ]
    else:
        model = KMeans(k=num_hubs, weightCol="weight", seed=seed).fit(
            with_features(positions, ["lat", "lon"])
        )
        centroids = _refine_centroids(
            positions,
            [tuple(centroid) for centroid in model.clusterCenters()],
            num_hubs,
        )
    return flooded.selectExpr(
        "node_id", f"{_nearest_hub_expr(centroids)} AS nearest"
    ).selectExpr(
        "node_id AS place_id", "nearest.hub", "nearest.hub_lat", "nearest.hub_lon"
    )


def _nearest_hub_expr(centroids: list[LatLon]) -> str:
    candidates = (
        f"struct(pow(lat - {double(lat)}, 2) + pow(lon - {double(lon)}, 2) AS squared, "
        f"{hub} AS hub, {double(lat)} AS hub_lat, {double(lon)} AS hub_lon)"
        for hub, (lat, lon) in enumerate(sorted(centroids), start=1)
    )
    return f"array_min(array({', '.join(candidates)}))"


def _refine_centroids(
    positions: DataFrame, centroids: list[LatLon], num_hubs: int
) -> list[LatLon]:
    """Continue k-means if MLlib stopped early or left empty clusters, reseeding those at high-cost positions."""
    while True:
        clusters = (
            positions.selectExpr("*", f"inline(array({_nearest_hub_expr(centroids)}))")
            .groupBy("hub_lat", "hub_lon")
            .agg(
                *named_exprs(
                    weight="sum(weight)",
                    cost="sum(weight * squared)",
                    north="sum(weight * (lat - hub_lat)) / sum(weight)",
                    east="sum(weight * (lon - hub_lon)) / sum(weight)",
                    costliest="max(struct(weight * squared, lat, lon))",
                )
            )
            .collect()
        )
        cost_reduction = sum(
            cluster.weight * (cluster.north**2 + cluster.east**2)
            for cluster in clusters
        )
        if len(clusters) == num_hubs and cost_reduction <= CONVERGENCE_TOLERANCE * sum(
            cluster.cost for cluster in clusters
        ):
            return centroids
        reseed_positions = sorted(
            (cluster.costliest for cluster in clusters), reverse=True
        )[: num_hubs - len(clusters)]
        centroids = [
            (cluster.hub_lat + cluster.north, cluster.hub_lon + cluster.east)
            for cluster in clusters
        ]
        centroids += [(position.lat, position.lon) for position in reseed_positions]
