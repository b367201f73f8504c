"""Streaming jobs over elevation points. State holds one row per cell, so it is bounded by the grid size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.functions import hexgrid
from highground.functions.rise import is_wet
from highground.functions.sql import named_exprs
from highground.operators.cell_sets import build_cell_set, filter_by_cell_set
from highground.operators.flooding import cell_floors, assign_points_to_cells
from highground.operators.grids import FLAT_GRID
from highground.operators.staging import prepare_lookup, stage
from highground.sources import schemas
from highground.sources.stored import KeyedTable
from highground.streaming.job import StreamJob


class CellLowestElevationStream(StreamJob):
    """Maintains each cell's minimum elevation, point count and latest delivery time."""

    input_schema = schemas.ELEVATION_POINTS_SCHEMA

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        schema = "cell bigint, cell_floor int, points bigint, last_delivered_at timestamp_ltz"
        self.cells = KeyedTable(spark, f"{self.folder}/cells", schema, keys=("cell",))

    def transform(self, df: DataFrame) -> DataFrame:
        return cell_floors(df, points="count(*)", last_delivered_at="max(delivered_at)")

    def store(self, batch_name: str, df: DataFrame) -> bool:
        return self.cells.upsert(batch_name, df)

    def result(self) -> DataFrame:
        return self.cells.read().selectExpr(
            *hexgrid.axial_coordinates("cell"), "* EXCEPT (cell)"
        )


class FloodAlertStream(StreamJob):
    """Maintains one alert per flooded place, based on the earliest flooded point in its cell.

    A late-arriving point with an earlier delivery time updates the alert.
    """

    input_schema = schemas.ELEVATION_POINTS_SCHEMA

    def __init__(self, places: DataFrame, rise: int, state_dir: str) -> None:
        super().__init__(places.sparkSession, state_dir, rise)
        self.is_low = is_wet(rise, "elevation")
        self.places = stage(
            FLAT_GRID.with_cell(places).selectExpr(
                "node_id AS place_id", "people", "cell"
            )
        )
        self.inhabited = build_cell_set(self.places)
        schema = "place_id bigint, people int, first_seen_at timestamp_ltz, first_elevation int"
        self.alerts = KeyedTable(
            self.spark, f"{self.folder}/alerts", schema, keys=("place_id",)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        flooded_points_df = filter_by_cell_set(
            assign_points_to_cells(df.filter(self.is_low)), self.inhabited
        )
        earliest_point_expr = (
            "min(struct(delivered_at AS first_seen_at, elevation AS first_elevation))"
        )
        return (
            flooded_points_df.groupBy("cell")
            .agg(*named_exprs(first=earliest_point_expr))
            .select("cell", "first.*")
        )

    def store(self, batch_name: str, df: DataFrame) -> bool:
        return not self.alerts.has(batch_name) and self.alerts.upsert(
            batch_name, self.places.join(prepare_lookup(df), "cell")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
