"""Flood and escape route queries based on cell connectivity. Water can't cross a cell without a floor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.operators import connectivity, elements
from highground.rules import DEFAULT_RISE
from highground.sources.readers import InputTables


def sea_connected_flooding(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Distinguish low-lying places connected to the sea from those in basins behind higher ground.

    Returns:
        For each flooded ``place_id``: whether it is ``reached`` through low cells from a cell with a sea point,
        and the number of ``hops``.
    """
    tables = InputTables(spark, data_dir)
    return connectivity.sea_reach(elements.places(tables.elements), tables.points, rise)


def flood_zones(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Group low-lying cells, including the sea, into contiguous zones (connected components).

    Returns:
        Each zone's first cell as ``zone_q`` and ``zone_r``, its number of ``cells``, its ``lowest_floor``, and
        the ``places`` and ``evacuees`` in it.
    """
    tables = InputTables(spark, data_dir)
    return connectivity.low_zones(elements.places(tables.elements), tables.points, rise)


def flood_onset_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smallest rise at which the sea reaches each place over the terrain.

    Returns:
        For each ``place_id`` with a ``cell_floor``: ``onset_rise``, the highest floor on the minimax path from
        the sea, clamped to at least 0, or null if there is no path.
    """
    tables = InputTables(spark, data_dir)
    return connectivity.onset_rises(elements.places(tables.elements), tables.points)


def cut_off_places(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find places that stay dry but end up on an island with no safe city.

    Returns:
        ``place_id``, ``people``, the island's first cell as ``island_q`` and ``island_r``, and ``island_cells``.
    """
    tables = InputTables(spark, data_dir)
    return connectivity.marooned_places(
        elements.places(tables.elements), tables.points, rise
    )


def overland_route_to_safety(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find each flooded place's nearest safe city by shortest path over present-day land, avoiding bays and lakes.

    A route may enter any cell that contains a land point, a flooded place or a safe city.

    Returns:
        ``place_id``, ``city_id`` and the number of cell-to-cell ``moves``; the last two are null if there is no route.
    """
    tables = InputTables(spark, data_dir)
    return connectivity.overland_routes(
        elements.places(tables.elements), tables.points, rise
    )


def elevation_void_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate cloud-covered cells from their edges inward, so that places in them aren't dropped.

    A void is a cell whose floor is missing or the no-data sentinel. Voids are filled layer by layer, each with
    the mean of its neighbours that already have a value.

    Returns:
        For each void: ``cell_q``, ``cell_r``, ``filled_elevation`` and its 1-based layer as ``fill_round``.
    """
    return connectivity.fill_elevation_voids(InputTables(spark, data_dir).points)
