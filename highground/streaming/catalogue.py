"""Registry of streaming job factories by name. Each takes the input tables, a rise and a state directory."""

from __future__ import annotations

from collections.abc import Callable

from highground.operators.elements import places
from highground.operators.flooding import get_places_with_floors
from highground.sources.readers import InputTables
from highground.streaming.edits import (
    CurrentPlacesStream,
    FloodZoneEditStream,
    PopulationJumpStream,
)
from highground.streaming.elevation import CellLowestElevationStream, FloodAlertStream
from highground.streaming.job import StreamJob
from highground.streaming.requests import RiseRequestStream

STREAMS: dict[str, Callable[[InputTables, int, str], StreamJob]] = {
    "cell_lowest_elevation": lambda tables, rise, state_dir: CellLowestElevationStream(
        tables.spark, state_dir
    ),
    "flood_alerts": lambda tables, rise, state_dir: FloodAlertStream(
        places(tables.elements), rise, state_dir
    ),
    "current_places": lambda tables, rise, state_dir: CurrentPlacesStream(
        tables.elements, state_dir
    ),
    "flood_zone_edits": lambda tables, rise, state_dir: FloodZoneEditStream(
        tables.points, rise, state_dir
    ),
    "population_jumps": lambda tables, rise, state_dir: PopulationJumpStream(
        tables.elements, state_dir
    ),
    "rise_request_answers": lambda tables, rise, state_dir: RiseRequestStream(
        get_places_with_floors(tables.elements, tables.points), tables.areas, state_dir
    ),
}
