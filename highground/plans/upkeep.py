"""Incrementally maintained tables. Updates are idempotent: a replayed batch is applied only once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from highground.functions.rise import validate_rise
from highground.functions.sql import named_exprs
from highground.operators.cell_sets import (
    build_cell_set,
    filter_by_cell_set,
    bitmap_word_bounds,
)
from highground.operators.flooding import assign_points_to_cells
from highground.operators.ranking import first_per_key
from highground.operators.staging import StagingScope, tasks_for
from highground.operators.terrain import IS_MEASURED
from highground.operators.versions import (
    LATEST_FIRST_ORDER,
    get_feed_versions,
    get_snapshot_versions,
)
from highground.sources import schemas
from highground.sources.stored import KeyedTable, build_range_predicate


class MapStore:
    """Stores the full map, keeping the highest version of each element regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{schemas.MAP_ELEMENTS_SCHEMA}, from_snapshot boolean, deleted boolean"
        )
        self.table = KeyedTable(
            spark, path, schema, keys=("type", "id"), precedence=LATEST_FIRST_ORDER
        )

    def load_snapshot(self, elements: DataFrame) -> None:
        """Load the initial snapshot. Fails if the table was initialized from a different one."""
        self.table.start_from(get_snapshot_versions(elements))

    def merge(self, batch_id: str, changes: DataFrame) -> None:
        """Apply the inserts, updates and deletes in a batch of the change feed."""
        self.table.upsert(
            batch_id,
            first_per_key(
                get_feed_versions(changes), self.table.keys, ["version DESC"]
            ),
        )

    def compact(self) -> None:
        """Compact the merged batches into one set of files, which readers can scan without a shuffle."""
        self.table.compact()

    def read(self) -> DataFrame:
        """Return the current elements in the snapshot schema."""
        return self.table.read().drop("from_snapshot")


class ElevationStore:
    """Stores cell elevations, computed from the latest reading at each position.

    A new reading can raise a cell's minimum, so the stored minimum isn't enough for an incremental update.
    The readings are therefore stored too, and the cells affected by a batch are recomputed from them.
    Readings are clustered by cell, so that a batch scans only the history of its own region.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = KeyedTable(
            spark,
            f"{path}/readings",
            "cell bigint, lat double, lon double, elevation int, delivered_at timestamp_ltz",
            # The cell is derived from the position. As the leading key, it leaves stored rows nearly sorted for a merge.
            keys=("cell", "lat", "lon"),
            precedence=("delivered_at DESC", "elevation"),
            clustered_by="cell",
        )
        self.cells = KeyedTable(
            spark,
            f"{path}/cells",
            "cell bigint, lowest_elevation int, positions bigint, updated_at timestamp_ltz",
            keys=("cell",),
        )

    def upsert(self, batch_id: str, points: DataFrame) -> None:
        """Upsert a batch of points. After a failure between the two table writes, retrying the batch completes it."""
        if self.cells.has(batch_id):
            return
        with tasks_for(points.sparkSession, points.count()):
            self.readings.upsert(
                batch_id, assign_points_to_cells(points.filter(IS_MEASURED))
            )
            self.cells.upsert(batch_id, self._cells_touched_by(batch_id))

    def _cells_touched_by(self, batch_id: str) -> DataFrame:
        affected_cells = build_cell_set(self.readings.batch(batch_id))
        range_predicate = build_range_predicate(
            bitmap_word_bounds(affected_cells), "cell"
        )
        current_df = self.readings.read(
            narrow=lambda readings: filter_by_cell_set(
                readings.filter(range_predicate), affected_cells
            )
        )
        agg_exprs = named_exprs(
            lowest_elevation="min(elevation)",
            positions="count(*)",
            updated_at="max(delivered_at)",
        )
        return current_df.groupBy("cell").agg(*agg_exprs)

    def read(self) -> DataFrame:
        """Return each ``cell`` with its ``lowest_elevation``, number of ``positions`` and ``updated_at``."""
        return self.cells.read()


class AssignmentStore:
    """Stores each flooded place's population and nearest city for one rise, in a subdirectory for that rise."""

    def __init__(self, spark: SparkSession, path: str, rise: int) -> None:
        schema = "place_id bigint, people int, city_id bigint, deleted boolean"
        self.table = KeyedTable(
            spark, f"{path}/rise-{validate_rise(rise)}", schema, keys=("place_id",)
        )

    def refresh(self, assignments: DataFrame) -> None:
        """Sync the table to the given assignments. Only the differences are written, so a rerun is a no-op."""
        changes_df = diff_assignments(self.read(), assignments).selectExpr(
            "place_id",
            "new_people AS people",
            "new_city_id AS city_id",
            "status = 'removed' AS deleted",
        )
        with StagingScope() as staging:
            changes_df, metrics = staging.stage_and_measure(
                "changes", changes_df, rows="count(*)"
            )
            if metrics["rows"]:
                self.table.upsert(uuid.uuid4().hex, changes_df)

    def read(self) -> DataFrame:
        """Return the current assignments: ``place_id``, ``people`` and ``city_id``."""
        return self.table.read()


def diff_assignments(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` assignments, with their old and new people and city."""
    old_df, new_df = (
        df.selectExpr("place_id", f"struct(people, city_id) AS {side}")
        for side, df in (("old", old_df), ("new", new_df))
    )
    return (
        old_df.join(new_df, "place_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "place_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS status",
            "old.people AS old_people",
            "new.people AS new_people",
            "old.city_id AS old_city_id",
            "new.city_id AS new_city_id",
        )
    )
