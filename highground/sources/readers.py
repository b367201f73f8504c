"""Readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from highground.sources import schemas
from highground.sources.workspace import count_paths


def read_map(spark: SparkSession, path: str, file_format: str = "orc") -> DataFrame:
    """Read map elements and validate that the schema has the columns required by the evacuation job."""
    elements = spark.read.format(file_format).load(path)
    schemas.require_columns(elements.schema, schemas.JOB_ELEMENT_SCHEMA, path)
    return elements


def read_elevation(spark: SparkSession, path: str) -> DataFrame:
    """Read elevation points from Parquet and validate that the schema has the columns required by the evacuation job."""
    points = spark.read.parquet(path)
    schemas.require_columns(points.schema, schemas.JOB_POINT_SCHEMA, path)
    return points


@dataclass(frozen=True)
class InputTables:
    """The five input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``.

    The map may be ``map_elements.orc`` instead. Tables are loaded on access, so unused ones need not exist.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str, file_format: str = "parquet") -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.{file_format}"

    def _read(self, table: str, schema: str, file_format: str = "parquet") -> DataFrame:
        return self.spark.read.load(self.path(table, file_format), file_format, schema)

    @property
    def map_format(self) -> str:
        """The map's file format: ``orc`` if ``map_elements.orc`` exists, otherwise ``parquet``."""
        return (
            "orc"
            if count_paths(self.spark, self.path("map_elements", "orc"))
            else "parquet"
        )

    @property
    def elements(self) -> DataFrame:
        """The map's nodes, ways and relations."""
        return self._read("map_elements", schemas.MAP_ELEMENTS_SCHEMA, self.map_format)

    @property
    def points(self) -> DataFrame:
        """Elevation samples."""
        return self._read("elevation_points", schemas.ELEVATION_POINTS_SCHEMA)

    @property
    def changes(self) -> DataFrame:
        """The change feed of map elements."""
        return self._read("element_changes", schemas.ELEMENT_CHANGES_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """Sea level rise scenarios requested by planners."""
        return self._read("rise_requests", schemas.RISE_REQUESTS_SCHEMA)

    @property
    def areas(self) -> DataFrame:
        """Bounding boxes that define the regional extracts."""
        return self._read("map_areas", schemas.MAP_AREAS_SCHEMA)
