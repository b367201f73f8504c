"""Extraction, profiling and data quality queries on the map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.functions import hexgrid
from highground.operators import elements
from highground.operators.duplicates import find_duplicate_places
from highground.operators.grids import FLAT_GRID
from highground.plans.intake import export_extracts, validate_inputs
from highground.sources.readers import InputTables, read_elevation, read_map
from highground.sources.workspace import new_temp_path


def node_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each node that has coordinates to a cell on the fine and coarse grids.

    Returns:
        ``node_id``, ``cell_q``, ``cell_r``, ``coarse_q`` and ``coarse_r``.
    """
    return _assign_to_both_grids(
        elements.select_located_nodes(InputTables(spark, data_dir).elements), "node_id"
    )


def node_tag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four tags used by the evacuation plan into columns.

    Includes every node with at least one of these tags, even if it has no coordinates.

    Returns:
        ``node_id``, ``lat``, ``lon`` and the raw tag values ``name``, ``place``, ``population`` and ``harbour``.
    """
    return elements.extract_tag_columns(InputTables(spark, data_dir).elements)


def populated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated places with their population parsed as a number.

    Returns:
        ``place_id``, ``name``, ``kind``, ``people`` (null if the tag cannot be parsed), ``lat`` and ``lon``.
    """
    places = elements.places(InputTables(spark, data_dir).elements)
    return places.selectExpr(
        "node_id AS place_id", "name", "kind", "people", "lat", "lon"
    )


def harbour_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fine and coarse cells of nodes tagged ``harbour=yes``, regardless of their other tags.

    Returns:
        ``harbour_id``, ``cell_q``, ``cell_r``, ``coarse_q`` and ``coarse_r``.
    """
    return _assign_to_both_grids(
        elements.harbours(InputTables(spark, data_dir).elements), "harbour_id"
    )


def tag_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all tags to show which keys and values a filter would match or miss.

    Returns:
        One row per ``element_type`` and ``tag_key``, with the ``elements`` and ``distinct_values`` counts and
        the most frequent value as ``top_value`` with its ``top_count``. Ties go to the smallest value.
    """
    return elements.compute_tag_usage(InputTables(spark, data_dir).elements)


def population_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover population counts from free-text tags that the plan fails to parse or parses incorrectly.

    Uses the first number in the text, handling thousands separators and ignoring qualifiers:
    ``ca. 1 200 (2020)`` is 1200, ``12.345`` is 12345 and ``200-300`` is 200.

    Returns:
        ``place_id``, ``population_text``, ``people`` as parsed by the plan, and ``repaired``.
    """
    return elements.repair_populations(InputTables(spark, data_dir).elements)


def duplicate_place_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settlements that were mapped twice, excluding distant places that only share a name.

    Duplicates are at most two grid steps apart, and their names match after normalising case, surrounding
    spaces and Unicode form.

    Returns:
        One row per pair: the smaller id as ``place_id``, the larger as ``twin_id``, and their ``distance``.
    """
    return find_duplicate_places(elements.places(InputTables(spark, data_dir).elements))


def input_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate both raw inputs and quarantine the rows that the plan would drop or misinterpret.

    Valid rows are written to ``<output>/<table>/screened=clean``. Rows with missing coordinates, a missing
    elevation or an unparseable population go to ``screened=quarantine``. An input with missing columns or
    wrong column types is rejected.

    Returns:
        The ``row_count`` per ``source_table`` and ``verdict``. The counts sum to the number of input rows.
    """
    tables = InputTables(spark, data_dir)
    map_format = tables.map_format
    return validate_inputs(
        read_map(spark, tables.path("map_elements", map_format), map_format),
        read_elevation(spark, tables.path("elevation_points")),
        output or new_temp_path(spark, "screened"),
    )


def area_extract_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export an ORC extract per area, containing its nodes and the ways that reference them, unmodified.

    Returns:
        One row per ``area_id``, with the ``nodes`` and ``ways`` counts read back from ``<output>/area_id=<id>``.
    """
    tables = InputTables(spark, data_dir)
    return export_extracts(
        tables.elements, tables.areas, output or new_temp_path(spark, "extracts")
    )


def _assign_to_both_grids(nodes: DataFrame, id_alias: str) -> DataFrame:
    return FLAT_GRID.with_coarse(FLAT_GRID.with_cell(nodes)).selectExpr(
        f"node_id AS {id_alias}",
        *hexgrid.axial_coordinates("cell"),
        *hexgrid.axial_coordinates("coarse"),
    )
