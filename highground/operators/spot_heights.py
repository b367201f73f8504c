"""A place's own elevation: that of the sample nearest to it, rather than the lowest of its cell."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions import hexgrid
from highground.functions.spaces import LAT_LON_SPACE
from highground.functions.sql import double, named_exprs
from highground.operators.cell_sets import build_cell_set, filter_by_cell_set
from highground.operators.flooding import assign_points_to_cells
from highground.operators.nearest import nearest
from highground.operators.staging import (
    FIELD_BYTES,
    prepare_lookup,
    can_broadcast,
    stage,
    stage_and_measure,
    tasks_for,
)
from highground.operators.terrain import IS_MEASURED

# In degrees. Must not exceed the cell side length, so the search stays within a cell and its neighbours.
SEARCH_RADIUS = 0.01
# Cells with more distinct place positions than this use the nearest-neighbour index instead of a direct join.
MAX_DIRECT_JOIN_POSITIONS = 8

_SURROUNDING_CELLS_EXPR = f"explode({hexgrid.grid_disk('cell')}) AS cell"
_PROBE_BYTES = 3 * FIELD_BYTES
# Pack distance (in units of 2 ** -96 degrees) and then elevation into one numeric sort key. Spark can use hash
# aggregation for the minimum of a number, but falls back to sort aggregation for a struct.
_SAMPLE_SORT_KEY_EXPR = f"CAST(distance * {double(2**96)} AS DECIMAL(27)) * {2**32} + (elevation + {2**31}L)"
_NEAREST_ELEVATION_EXPR = (
    f"CAST(min({_SAMPLE_SORT_KEY_EXPR}) % {2**32} - {2**31} AS INT)"
)


def with_own_elevation(places: DataFrame, points: DataFrame) -> DataFrame:
    """Add the nearest sample's elevation as ``own_elevation``, breaking ties by the lowest elevation.

    ``places`` must have a ``cell`` column. Points are joined to the few place positions in and around
    their cell and aggregated map-side. For dense cells, where that many-to-many join would be too large,
    the surrounding points are indexed for a nearest-neighbour join instead.
    """
    places = stage(places)
    points = assign_points_to_cells(points.filter(IS_MEASURED)).select(
        "cell", "lat", "lon", "elevation"
    )
    positions = places.select("cell", "lat", "lon").distinct()
    dense_cells = (
        positions.groupBy("cell")
        .agg(*named_exprs(crowded=f"count(*) > {MAX_DIRECT_JOIN_POSITIONS}"))
        .filter("crowded")
    )
    positions = positions.join(prepare_lookup(dense_cells), "cell", "left")
    probe_count_expr = (
        f"count_if(crowded IS NULL) * {len(hexgrid.grid_disk_offsets(1))}"
    )
    positions, metrics = stage_and_measure(
        positions, crowded="count(crowded)", probes=probe_count_expr
    )

    with tasks_for(places.sparkSession, metrics["probes"]):
        elevations = _lookup_elevations_by_join(
            positions.filter("crowded IS NULL"),
            points,
            metrics["probes"] * _PROBE_BYTES,
        )
        if metrics["crowded"]:
            elevations = elevations.unionByName(
                _lookup_elevations_by_index(positions.filter("crowded"), points)
            )
        elevations = prepare_lookup(
            elevations.withColumnRenamed("elevation", "own_elevation")
        )
    return places.join(elevations, ["lat", "lon"], "left")


def _lookup_elevations_by_join(
    positions: DataFrame, points: DataFrame, probe_bytes: int
) -> DataFrame:
    probes = positions.selectExpr(
        "lat AS place_lat", "lon AS place_lon", _SURROUNDING_CELLS_EXPR
    )
    if can_broadcast(probes, probe_bytes):
        probes = probes.hint("broadcast")
    else:
        # The join will shuffle, so first filter out points far from any place if the cell set can be broadcast.
        nearby_cells = build_cell_set(probes)
        if can_broadcast(
            nearby_cells, nearby_cells.count() * len(nearby_cells.columns) * FIELD_BYTES
        ):
            points = filter_by_cell_set(points, nearby_cells)
        # A shuffle hash join holds only one partition of probes per task; a sort-merge join would sort the points.
        probes = probes.hint("shuffle_hash")
    return (
        points.join(probes, "cell")
        .selectExpr(
            "place_lat",
            "place_lon",
            "elevation",
            f"{LAT_LON_SPACE.distance_to('place_')} AS distance",
        )
        .filter(f"distance <= {double(SEARCH_RADIUS)}")
        .groupBy(*named_exprs(lat="place_lat", lon="place_lon"))
        .agg(*named_exprs(elevation=_NEAREST_ELEVATION_EXPR))
    )


def _lookup_elevations_by_index(positions: DataFrame, points: DataFrame) -> DataFrame:
    samples = stage(
        filter_by_cell_set(
            points, build_cell_set(positions.selectExpr(_SURROUNDING_CELLS_EXPR))
        ).drop("cell")
    )
    query_points = positions.select("lat", "lon")
    matches = nearest(
        query_points,
        samples,
        LAT_LON_SPACE,
        key=["lat", "lon"],
        ties=["elevation"],
        within=SEARCH_RADIUS,
    )
    return matches.select("lat", "lon", "elevation")
