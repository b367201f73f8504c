"""Spatial grids used to join places to elevation points and to search for evacuation destinations."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from highground.functions import hexgrid

HAS_COORDINATES = "lat IS NOT NULL AND lon IS NOT NULL"


class Grid(Protocol):
    """A hexagonal grid with fine and coarse resolutions. Each method adds columns to its input DataFrame."""

    # Columns that identify the chart (local coordinate plane) in which ``q`` and ``r`` are defined.
    chart: tuple[str, ...]

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add ``cell``, computed from ``lat`` and ``lon``."""

    def with_coarse(self, df: DataFrame) -> DataFrame:
        """Add ``coarse``, computed from ``lat`` and ``lon``."""

    def with_nearby(self, df: DataFrame) -> DataFrame:
        """Add ``nearby``, an array of ``coarse`` and its adjacent coarse cells."""

    def as_sources(self, df: DataFrame) -> DataFrame:
        """Add the axial coordinates ``q`` and ``r`` of ``cell`` in its own chart."""

    def as_targets(self, df: DataFrame, max_distance: int) -> DataFrame:
        """Add ``q`` and ``r`` of ``cell``, with one row per chart within ``max_distance`` grid steps of it."""


class FlatGrid:
    """A grid that treats latitude and longitude as planar. Cells narrow towards the poles and don't wrap at the date line."""

    chart: tuple[str, ...] = ()

    def with_cell(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{hexgrid.latlon_to_cell()} AS cell")

    def with_coarse(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{hexgrid.latlon_to_cell(size=hexgrid.COARSE_CELL_SIZE)} AS coarse"
        )

    def with_nearby(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{hexgrid.grid_disk('coarse')} AS nearby")

    def as_sources(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", *hexgrid.axial_coordinates("cell", prefix=""))

    def as_targets(self, df: DataFrame, max_distance: int) -> DataFrame:
        return self.as_sources(df)


FLAT_GRID = FlatGrid()
