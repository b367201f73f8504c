"""Queries that replay a stored table through a streaming job in several micro-batches.

Late rows are never dropped, and the results are independent of arrival order and restarts.
Each job stores its state in ``output``. Rerunning with the same ``output`` processes only new files.
To run a job on a live directory instead, see ``highground stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.operators import elements
from highground.operators.flooding import get_places_with_floors
from highground.rules import DEFAULT_RISE
from highground.sources.readers import InputTables
from highground.sources.workspace import new_temp_path
from highground.streaming.edits import (
    CurrentPlacesStream,
    FloodZoneEditStream,
    PopulationJumpStream,
)
from highground.streaming.elevation import CellLowestElevationStream, FloodAlertStream
from highground.streaming.replay import replay
from highground.streaming.requests import RiseRequestStream


def stream_cell_lowest_elevation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each cell's minimum elevation as elevation files arrive.

    Returns:
        ``cell_q``, ``cell_r``, ``cell_floor``, ``points`` (count including duplicates) and ``last_delivered_at``.
    """
    job = CellLowestElevationStream(
        spark, output or new_temp_path(spark, "cell-floors")
    )
    return replay(
        job, InputTables(spark, data_dir).path("elevation_points"), "delivered_at"
    )


def stream_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    output: str | None = None,
) -> DataFrame:
    """Emit one alert per place as soon as an incoming elevation point shows that it floods.

    Returns:
        ``place_id``, ``people``, and the earliest such point's ``first_seen_at`` and ``first_elevation``.
    """
    tables = InputTables(spark, data_dir)
    job = FloodAlertStream(
        elements.places(tables.elements),
        rise,
        output or new_temp_path(spark, "flood-alerts"),
    )
    return replay(job, tables.path("elevation_points"), "delivered_at")


def stream_current_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the populated places from the change feed, keeping the highest version of each node.

    Returns:
        ``place_id``, ``version``, ``name``, ``kind``, ``people``, ``lat`` and ``lon``.
    """
    tables = InputTables(spark, data_dir)
    job = CurrentPlacesStream(
        tables.elements, output or new_temp_path(spark, "current-places")
    )
    return replay(job, tables.path("element_changes"), "published_at")


def stream_flood_zone_edits(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    output: str | None = None,
) -> DataFrame:
    """Count node edits in flooded cells over sliding seven-day windows to show where a plan is going stale.

    Returns:
        One row per ``window_start`` (UTC midnight), ``coarse_q`` and ``coarse_r``, with the number of ``edits``
        in the window and the number of those with a place tag as ``place_edits``.
    """
    tables = InputTables(spark, data_dir)
    job = FloodZoneEditStream(
        tables.points, rise, output or new_temp_path(spark, "flood-zone-edits")
    )
    return replay(job, tables.path("element_changes"), "published_at")


def stream_rise_request_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each planner request exactly once with the flood totals for its area and sea level rise.

    Requests with an unknown area or an invalid rise are written to a quarantine directory instead.

    Returns:
        ``request_id``, ``area_id``, ``rise``, ``flooded_places`` and ``flooded_people``.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "requests")
    job = RiseRequestStream(
        get_places_with_floors(tables.elements, tables.points), tables.areas, output_dir
    )
    return replay(job, tables.path("rise_requests"), "requested_at")


def stream_population_jumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag edits that change a population by a factor of five or more, before they distort evacuee counts.

    Each edit is flagged only once.

    Returns:
        ``node_id``, ``version``, ``edited_at``, ``old_people`` (from the previous version) and ``new_people``.
    """
    tables = InputTables(spark, data_dir)
    job = PopulationJumpStream(
        tables.elements, output or new_temp_path(spark, "population-jumps")
    )
    return replay(job, tables.path("element_changes"), "published_at")
