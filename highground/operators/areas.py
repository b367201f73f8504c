"""Spatial joins between positions and area bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.sql import named_exprs
from highground.operators.grids import HAS_COORDINATES
from highground.operators.ranking import first_per_key
from highground.operators.staging import prepare_lookup, get_shuffle_partitions

INDEX_TILE_DEGREES = 5


def build_area_index(areas: DataFrame) -> DataFrame:
    """Build a spatial index with one row per area and index tile that its bounding box overlaps."""

    def explode_tiles_expr(axis: str, limit: int) -> str:
        low, high = (
            f"greatest(least({bound}_{axis}, {limit}), -{limit})"
            for bound in ("min", "max")
        )
        return f"explode(sequence({_square(low)}, {_square(high)})) AS {axis}_square"

    boxes = areas.selectExpr(
        "area_id",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
        explode_tiles_expr("lat", 90),
    )
    return prepare_lookup(boxes.selectExpr("*", explode_tiles_expr("lon", 180)))


def join_to_areas(df: DataFrame, area_index: DataFrame) -> DataFrame:
    """Join each row to every area in :func:`build_area_index` that contains it, adding ``area_id``.

    The index tile is the join key, so each row is only tested against a few nearby bounding boxes.
    """
    join_condition = " AND ".join(
        f"{_square(axis)} = {axis}_square AND {axis} >= min_{axis} AND {axis} < max_{axis}"
        for axis in ("lat", "lon")
    )
    return df.join(area_index, F.expr(join_condition)).select(*df.columns, "area_id")


def extract_area_elements(elements: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each area's nodes and the ways that reference them, deduplicated and with ``area_id`` added.

    Ways are matched to areas using only their ids. Elements are then range-partitioned by location
    and only replicated per area after that shuffle. A small area therefore ends up in a few partitions,
    while a planet-sized area is distributed across all of them.
    """
    area_index = build_area_index(areas)
    num_partitions = get_shuffle_partitions(elements)
    nodes = elements.filter(f"type = 'node' AND {HAS_COORDINATES}")
    ways = elements.filter("type = 'way'")
    positions = nodes.selectExpr("id AS ref", "lat", "lon")
    way_nodes = ways.selectExpr("id", "explode(array_distinct(nds.ref)) AS ref").join(
        positions, "ref"
    )
    way_areas = (
        join_to_areas(way_nodes, area_index)
        .groupBy("id")
        .agg(*named_exprs(area_ids="sort_array(collect_set(area_id))"))
    )

    deduped_nodes = first_per_key(nodes, ["id"], ["version"]).repartitionByRange(
        num_partitions, F.expr(_square("lat")), F.expr(_square("lon")), "id"
    )
    deduped_ways = first_per_key(ways, ["id"], ["version"]).join(way_areas, "id")
    ways_by_area = deduped_ways.repartitionByRange(
        num_partitions, "area_ids", "id"
    ).selectExpr(*elements.columns, "explode(area_ids) AS area_id")
    return join_to_areas(deduped_nodes, area_index).unionByName(ways_by_area)


def _square(degrees: str) -> str:
    return f"floor(CAST({degrees} AS DOUBLE) / {INDEX_TILE_DEGREES})"
