"""Streaming jobs over the map's change feed, which contains duplicate, late and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions import hexgrid
from highground.functions.sql import named_exprs
from highground.operators.cell_sets import filter_by_cell_set
from highground.operators.elements import (
    PLACE_SELECT_EXPRS,
    POSITION_COLUMNS,
    POPULATION_EXPR,
    is_place,
)
from highground.operators.flooding import wet_cells
from highground.operators.grids import FLAT_GRID, HAS_COORDINATES
from highground.operators.ranking import first_per_key
from highground.operators.staging import StagingScope, prepare_lookup
from highground.operators.versions import get_feed_versions, get_snapshot_versions
from highground.rules import STANDARD_RULES, PlanRules
from highground.sources import schemas
from highground.sources.stored import BatchLog, KeyedTable, build_key_filter
from highground.streaming.job import StreamJob
from highground.streaming.repeats import (
    BATCH_TIME_EXPR,
    deduplicate_stream,
    build_single_batch_time_expr,
)


class CurrentPlacesStream(StreamJob):
    """Maintains the current table of inhabited places.

    A second table, clustered by id, holds the latest version of every node. Each batch looks up only its own
    nodes there to discard stale and duplicate edits, so the streaming query is stateless.
    """

    input_schema = schemas.ELEMENT_CHANGES_SCHEMA
    output_mode = "append"

    def __init__(
        self, elements: DataFrame, state_dir: str, rules: PlanRules = STANDARD_RULES
    ) -> None:
        super().__init__(elements.sparkSession, state_dir)
        self.rules = rules
        place_ddl = (
            "place struct<name:string,kind:string,people:int,lat:double,lon:double>"
        )
        self.places, self.versions = (
            KeyedTable(
                self.spark,
                f"{self.folder}/{name}",
                schema,
                keys=("place_id",),
                clustered_by=cluster_column,
            )
            for name, schema, cluster_column in (
                (
                    "places",
                    f"place_id bigint, version bigint, deleted boolean, {place_ddl}",
                    None,
                ),
                (
                    "versions",
                    "place_id bigint, version bigint, is_place boolean",
                    "place_id",
                ),
            )
        )
        with StagingScope() as staging:
            nodes_df = staging.stage(
                "nodes", self._as_places(get_snapshot_versions(elements))
            )
            self.places.start_from(
                nodes_df.filter("is_place").select(self.places.columns)
            )
            self.versions.start_from(nodes_df.select(self.versions.columns))

    def transform(self, df: DataFrame) -> DataFrame:
        return self._as_places(get_feed_versions(df))

    def store(self, batch_name: str, df: DataFrame) -> bool:
        # Versions are committed last, so retrying a partially written batch computes the same updates.
        if self.versions.has(batch_name):
            return False
        with StagingScope() as staging:
            latest_df = staging.stage(
                "edits", first_per_key(df, ["place_id"], ["version DESC"])
            )
            existing_df = self.versions.read(
                narrow=build_key_filter(latest_df, "place_id")
            )
            existing_df = existing_df.selectExpr(
                "place_id", "version AS known_version", "is_place AS was_place"
            )
            updates_df = latest_df.join(existing_df, "place_id", "left").filter(
                "known_version IS NULL OR version > known_version"
            )
            updates_df = staging.stage("edits", updates_df)
            self.places.upsert(batch_name, updates_df.filter("is_place OR was_place"))
            return self.versions.upsert(batch_name, updates_df)

    def result(self) -> DataFrame:
        return self.places.read().select("place_id", "version", "place.*")

    def _as_places(self, versions_df: DataFrame) -> DataFrame:
        is_place_expr = f"coalesce(NOT deleted AND {HAS_COORDINATES} AND {is_place(self.rules)}, false)"
        place_expr = f"struct({', '.join(PLACE_SELECT_EXPRS + POSITION_COLUMNS)})"
        return versions_df.filter("type = 'node'").selectExpr(
            "id AS place_id",
            "version",
            f"{is_place_expr} AS is_place",
            f"NOT {is_place_expr} AS deleted",
            f"IF({is_place_expr}, {place_expr}, NULL) AS place",
        )


class FloodZoneEditStream(StreamJob):
    """Counts node edits in flooded cells per coarse cell, over 7-day sliding windows that start every UTC day.

    Edits are deduplicated using streaming state. Each batch's new edits are added to the stored window
    counts, whose size is bounded by the number of days and coarse cells.
    """

    input_schema = schemas.ELEMENT_CHANGES_SCHEMA

    def __init__(self, points: DataFrame, rise: int, state_dir: str) -> None:
        super().__init__(points.sparkSession, state_dir, rise)
        self.wet_cells = wet_cells(points, rise)
        schema = "window_start timestamp_ltz, coarse bigint, edits bigint, place_edits bigint"
        self.windows = KeyedTable(
            self.spark,
            f"{self.folder}/windows",
            schema,
            keys=("window_start", "coarse"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        edits_df = df.filter(
            f"type = 'node' AND change_kind != 'delete' AND {HAS_COORDINATES}"
        ).selectExpr(
            "id",
            "version",
            "edited_at",
            *POSITION_COLUMNS,
            "tags['place'] IS NOT NULL AS of_place",
        )
        flooded_df = filter_by_cell_set(
            FLAT_GRID.with_coarse(FLAT_GRID.with_cell(edits_df)), self.wet_cells
        )
        return deduplicate_stream(
            flooded_df.select("id", "version", "edited_at", "coarse", "of_place")
        )

    def store(self, batch_name: str, df: DataFrame) -> bool:
        increments_df = df.selectExpr(
            "window(edited_at, '7 days', '1 day').start AS window_start",
            "coarse",
            "1L AS edits",
            "IF(of_place, 1L, 0L) AS place_edits",
            "true AS touched",
        )
        counts_df = (
            increments_df.unionByName(self.windows.read(), allowMissingColumns=True)
            .groupBy(*self.windows.keys)
            .agg(
                *named_exprs(
                    edits="sum(edits)",
                    place_edits="sum(place_edits)",
                    touched="bool_or(touched)",
                )
            )
        )
        return self.windows.upsert(batch_name, counts_df.filter("touched"))

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "window_start", *hexgrid.axial_coordinates("coarse"), "edits", "place_edits"
        )


class PopulationJumpStream(StreamJob):
    """Flags edits that change a node's population by a factor of at least ``factor`` from the previous version.

    Each version takes part in two comparisons: as the new side against its predecessor and as the old side
    against its successor. State is keyed by comparison, so a frequently edited node doesn't become a hot key,
    and each comparison is reported only in the batch that completes it. Snapshot versions are clustered
    by id, and each batch looks up only its own nodes.
    """

    input_schema = schemas.ELEMENT_CHANGES_SCHEMA

    def __init__(self, elements: DataFrame, state_dir: str, factor: int = 5) -> None:
        super().__init__(elements.sparkSession, state_dir)
        self.factor = factor
        schema = "node_id bigint, snapshot_version bigint, snapshot_people int"
        self.snapshot = BatchLog(
            self.spark, f"{self.folder}/snapshot", schema, clustered_by="node_id"
        )
        nodes_df = elements.filter("type = 'node'").selectExpr(
            "id", "version", POPULATION_EXPR
        )
        with StagingScope() as staging:
            self.snapshot.start_from(
                staging.stage("nodes", nodes_df.toDF(*self.snapshot.columns))
            )
        schema = "node_id bigint, version bigint, edited_at timestamp_ltz, old_people int, new_people int"
        self.alerts = BatchLog(self.spark, f"{self.folder}/alerts", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        comparison_sides_expr = (
            "stack(2, version, true, try_add(version, 1), false) AS (version, is_new)"
        )
        return (
            df.filter("type = 'node' AND change_kind != 'delete'")
            .selectExpr(
                "id AS node_id",
                "version",
                "edited_at",
                f"{POPULATION_EXPR} AS people",
                BATCH_TIME_EXPR,
            )
            .filter("people > 0")
            .selectExpr(
                "node_id", "edited_at", "people", "batch_time", comparison_sides_expr
            )
            .groupBy("node_id", "version")
            .agg(
                *named_exprs(
                    edited_at="max(IF(is_new, edited_at, NULL))",
                    new_people="max(IF(is_new, people, NULL))",
                    feed_people="max(IF(is_new, NULL, people))",
                    new_came_now=f"{build_single_batch_time_expr('is_new')} = current_timestamp()",
                    old_came_now=f"{build_single_batch_time_expr('NOT is_new')} = current_timestamp()",
                )
            )
            .filter("new_people IS NOT NULL AND (new_came_now OR old_came_now)")
        )

    def store(self, batch_name: str, df: DataFrame) -> bool:
        if self.alerts.has(batch_name):
            return False
        with StagingScope() as staging:
            comparisons_df = staging.stage("comparisons", df)
            snapshot_df = build_key_filter(comparisons_df, "node_id")(
                self.snapshot.read()
            ).distinct()
            alerts_df = (
                comparisons_df.join(prepare_lookup(snapshot_df), "node_id", "left")
                .filter("NOT snapshot_version <=> version")
                .selectExpr(
                    "*", "try_add(snapshot_version, 1) <=> version AS follows_snapshot"
                )
                .filter("new_came_now OR NOT follows_snapshot")
                .selectExpr(
                    "*",
                    "IF(follows_snapshot, snapshot_people, feed_people) AS old_people",
                )
                .filter("old_people > 0")
                .filter(
                    f"new_people >= {self.factor}L * old_people OR old_people >= {self.factor}L * new_people"
                )
            )
            return self.alerts.add(batch_name, alerts_df)

    def result(self) -> DataFrame:
        return self.alerts.read()
