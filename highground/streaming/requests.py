"""Streaming job that answers planners' rise requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.rise import MAX_RISE
from highground.functions.sql import named_exprs
from highground.operators.areas import build_area_index, join_to_areas
from highground.operators.arguments import validate_arguments
from highground.operators.exposure import MIN_FLOODING_RISE_EXPR
from highground.operators.staging import prepare_lookup, stage
from highground.sources import schemas
from highground.sources.stored import BatchLog
from highground.streaming.job import StreamJob
from highground.streaming.repeats import deduplicate_stream

RISES_PER_BAND = 128


class RiseRequestStream(StreamJob):
    """Answers each valid request once with its area's flood exposure and quarantines the rest with a ``reason``.

    Each area's exposure is precomputed as a step function of the rise. Answering a request takes
    a single range lookup, regardless of the number of places in the area.
    """

    input_schema = schemas.RISE_REQUESTS_SCHEMA

    def __init__(self, places: DataFrame, areas_df: DataFrame, state_dir: str) -> None:
        super().__init__(places.sparkSession, state_dir)
        self.steps = prepare_lookup(_build_exposure_ranges(places, areas_df))
        schema = "request_id bigint, area_id bigint, rise int, flooded_places bigint, flooded_people bigint"
        self.answers = BatchLog(self.spark, f"{self.folder}/answers", schema)
        self.quarantine = BatchLog(
            self.spark,
            f"{self.folder}/quarantine",
            f"{schemas.RISE_REQUESTS_SCHEMA}, reason string",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return validate_arguments(deduplicate_stream(df))

    def store(self, batch_name: str, df: DataFrame) -> bool:
        join_condition = (
            f"status = 'valid' AND area_id = step_area AND rise DIV {RISES_PER_BAND} = band "
            "AND rise BETWEEN first_rise AND last_rise"
        )
        joined_df = self.steps.join(stage(df), F.expr(join_condition), "right")
        self.answers.add(batch_name, joined_df.filter("band IS NOT NULL"))
        reason_expr = "IF(status = 'valid', 'unknown_area', status) AS reason"
        self.quarantine.add(
            batch_name, joined_df.filter("band IS NULL").selectExpr("*", reason_expr)
        )
        return True

    def result(self) -> DataFrame:
        return self.answers.read()


def _build_exposure_ranges(places: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Return the rise ranges over which each area's exposure is constant, with one row per overlapping band."""
    floodable_df = join_to_areas(
        places.filter(f"cell_floor <= {MAX_RISE}"), build_area_index(areas_df)
    ).selectExpr(
        "area_id", f"{MIN_FLOODING_RISE_EXPR} AS first_rise", "1 AS places", "people"
    )
    window_spec = "(PARTITION BY area_id ORDER BY first_rise)"
    return (
        floodable_df.unionByName(
            areas_df.selectExpr(
                "area_id", "0 AS first_rise", "0 AS places", "0 AS people"
            )
        )
        .groupBy("area_id", "first_rise")
        .agg(*named_exprs(places="sum(places)", people="sum(people)"))
        .selectExpr(
            "area_id AS step_area",
            "first_rise",
            f"lead(first_rise - 1, 1, {MAX_RISE}) OVER {window_spec} AS last_rise",
            f"sum(places) OVER {window_spec} AS flooded_places",
            f"sum(people) OVER {window_spec} AS flooded_people",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_rise DIV {RISES_PER_BAND}, last_rise DIV {RISES_PER_BAND})) AS band",
        )
    )
