"""Incremental updates of stored tables from map edits and elevation deliveries.

Rerunning with the same ``output`` resumes from the stored state. A batch is skipped only if exactly the same
rows have already been applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.functions import hexgrid
from highground.operators import elements
from highground.operators.flooding import with_cell_floors
from highground.operators.grids import FLAT_GRID
from highground.operators.refuges import find_closest_cities
from highground.operators.staging import stage
from highground.operators.versions import edited_nodes, build_settlement_history
from highground.plans.upkeep import (
    AssignmentStore,
    ElevationStore,
    MapStore,
    diff_assignments,
)
from highground.rules import DEFAULT_RISE
from highground.sources.batches import quarterly_batches
from highground.sources.readers import InputTables
from highground.sources.workspace import new_temp_path
from highground.sources.writers import write_parquet


def map_snapshot_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored map snapshot in quarterly batches.

    The highest version of each element is kept, so a late edit can't restore an element that a higher version
    deleted. An ``output`` initialised from a different snapshot is rejected.

    Returns:
        ``element_type``, ``element_id``, ``version``, ``lat``, ``lon``, ``name`` and ``tag_count``.
    """
    tables = InputTables(spark, data_dir)
    store = MapStore(spark, output or new_temp_path(spark, "map"))
    store.load_snapshot(tables.elements)
    with quarterly_batches(tables.changes, "published_at") as batches:
        for batch_id, changes in batches:
            store.merge(batch_id, changes)
    store.compact()
    return store.read().selectExpr(
        "type AS element_type",
        "id AS element_id",
        "version",
        *elements.POSITION_COLUMNS,
        "tags['name'] AS name",
        "IF(tags IS NULL, 0, size(tags)) AS tag_count",
    )


def place_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of settlements, collapsing consecutive unchanged versions into one row.

    Returns:
        The rows written to ``output``: ``node_id``, ``from_version``, ``name``, ``kind``, ``population``,
        ``deleted``, ``valid_from`` and ``valid_to`` (null for the current row).
    """
    tables = InputTables(spark, data_dir)
    return write_parquet(
        build_settlement_history(tables.elements, tables.changes),
        output or new_temp_path(spark, "history"),
    )


def cell_elevation_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert elevation deliveries into the stored cell elevations in quarterly batches.

    Only the latest measurement per position is used, so a delivery can raise or lower a cell's elevation.

    Returns:
        ``cell_q``, ``cell_r``, ``lowest_elevation``, the number of ``positions``, and ``updated_at``.
    """
    store = ElevationStore(spark, output or new_temp_path(spark, "elevations"))
    measurements = InputTables(spark, data_dir).points.select(
        "lat", "lon", "elevation", "delivered_at"
    )
    with quarterly_batches(measurements, "delivered_at") as batches:
        for batch_id, points in batches:
            store.upsert(batch_id, points)
    return store.read().selectExpr(
        *hexgrid.axial_coordinates("cell"), "* EXCEPT (cell)"
    )


def plan_refresh_after_edits(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored closest-city assignments of flooded places from the change feed and return the diff.

    Only the differences are written. An unedited place can also change if a city near it is added or removed.
    The maps before and after the edits share one scan of the elevation points. Each rise has its own table
    under ``output``, which ends up matching a full recompute on the edited map regardless of its prior contents.

    Returns:
        ``place_id``, ``status`` (``added``, ``removed`` or ``changed``), ``old_people``, ``new_people``,
        ``old_city_id`` and ``new_city_id``.
    """
    tables = InputTables(spark, data_dir)
    edited_map = edited_nodes(tables.elements, tables.changes, ever=elements.is_place())
    old_places = elements.places(tables.elements).selectExpr("*", "false AS edited")
    new_places = elements.places(edited_map).selectExpr("*", "true AS edited")
    sites = stage(
        FLAT_GRID.with_coarse(
            with_cell_floors(old_places.unionByName(new_places), tables.points)
        )
    )
    assignments = stage(find_closest_cities(sites, rise, by=["edited"]))

    old_assignments = assignments.filter("NOT edited")
    new_assignments = assignments.filter("edited")
    store = AssignmentStore(spark, output or new_temp_path(spark, "assignments"), rise)
    if store.table.is_new():
        store.refresh(old_assignments)
    store.refresh(new_assignments)
    return diff_assignments(old_assignments, new_assignments)
