"""Jobs that prepare the inputs of a plan: validation, regional extracts and bucketed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from highground.functions.sql import named_exprs
from highground.operators import elements as map_elements
from highground.operators.areas import extract_area_elements
from highground.operators.flooding import cell_floors
from highground.operators.grids import FLAT_GRID, HAS_COORDINATES
from highground.operators.staging import get_shuffle_partitions
from highground.operators.terrain import NO_DATA
from highground.session import with_defaults
from highground.sources import schemas
from highground.sources.writers import save_bucketed, write_orc, write_parquet

PLACES_TABLE = "places_by_cell"
FLOORS_TABLE = "floors_by_cell"

# Maps each verdict to its SQL predicate. A row gets the first verdict that matches, or ``ok`` if none does.
POINT_QUALITY_CHECKS = {
    "no_position": f"NOT ({HAS_COORDINATES})",
    "no_elevation": "elevation IS NULL",
    "no_data_marker": f"elevation = {NO_DATA}",
}
ELEMENT_QUALITY_CHECKS = {
    "not_node": "type != 'node'",
    "no_position": f"NOT ({HAS_COORDINATES})",
    "bad_population": f"tags['population'] IS NOT NULL AND {map_elements.POPULATION_EXPR} IS NULL",
}
# Let each task keep one file open per verdict, which avoids a sort before the partitioned write.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def validate_inputs(elements: DataFrame, points: DataFrame, output: str) -> DataFrame:
    """Split each input, in one scan, into ``<output>/<table>/screened=clean`` and ``screened=quarantine``.

    Quarantined rows are those that a plan would silently lose or misread. Every row keeps its columns, and lies
    in a subfolder that gives it its ``verdict``. Ways and relations are only counted. Nothing is written unless
    both inputs have the columns that a plan needs.

    Returns:
        The ``row_count`` of each ``source_table`` and ``verdict`` that occurs.
    """
    schemas.require_columns(elements.schema, schemas.JOB_ELEMENT_SCHEMA, "map_elements")
    schemas.require_columns(points.schema, schemas.JOB_POINT_SCHEMA, "elevation_points")
    inputs = {
        "map_elements": (elements, ELEMENT_QUALITY_CHECKS),
        "elevation_points": (points, POINT_QUALITY_CHECKS),
    }
    counts = [
        (table, verdict, count)
        for table, (df, checks) in inputs.items()
        for verdict, count in _validate_and_write(
            df, checks, f"{output}/{table}"
        ).items()
        if count
    ]
    return points.sparkSession.createDataFrame(
        counts, "source_table string, verdict string, row_count bigint"
    )


def _validate_and_write(
    df: DataFrame, checks: dict[str, str], path: str
) -> dict[str, int]:
    """Write the rows partitioned by verdict, and return the count per verdict observed during the write."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{verdict}'" for verdict, condition in checks.items()
    )
    observation = Observation()
    validated_df = (
        df.selectExpr("*", f"CASE {when_clauses} ELSE 'ok' END AS verdict")
        .observe(
            observation,
            *named_exprs(
                **{
                    verdict: f"count_if(verdict = '{verdict}')"
                    for verdict in (*checks, "ok")
                }
            ),
        )
        .filter("verdict != 'not_node'")
        .selectExpr("*", "IF(verdict = 'ok', 'clean', 'quarantine') AS screened")
    )
    with with_defaults(df.sparkSession, _UNSORTED_WRITE_CONF):
        write_parquet(validated_df, path, ["screened", "verdict"])
    return observation.get


def export_extracts(elements: DataFrame, areas: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with an ORC partition ``area_id=<id>`` for each area that contains nodes.

    Returns:
        The number of ``nodes`` and ``ways`` in every area, counted from the written output.
    """
    written_df = write_orc(extract_area_elements(elements, areas), output, ["area_id"])
    return (
        written_df.select("area_id", "type")
        .unionByName(areas.select("area_id"), allowMissingColumns=True)
        .groupBy("area_id")
        .agg(
            *named_exprs(nodes="count_if(type = 'node')", ways="count_if(type = 'way')")
        )
    )


def write_bucketed_tables(
    elements: DataFrame, points: DataFrame, output: str, num_buckets: int | None = None
) -> DataFrame:
    """Overwrite the catalog tables of places and cell floors, and join them without a shuffle.

    Both are bucketed and sorted by cell, with their files under ``output``. The places table is left
    cached because every downstream query starts from it.
    """
    spark = elements.sparkSession
    num_buckets = num_buckets or get_shuffle_partitions(elements)
    places_df = FLAT_GRID.with_cell(map_elements.places(elements))
    save_bucketed(
        places_df, PLACES_TABLE, f"{output}/{PLACES_TABLE}", "cell", num_buckets
    )
    save_bucketed(
        cell_floors(points),
        FLOORS_TABLE,
        f"{output}/{FLOORS_TABLE}",
        "cell",
        num_buckets,
    )
    spark.catalog.cacheTable(PLACES_TABLE)
    floors_df = spark.table(FLOORS_TABLE).filter("cell_floor IS NOT NULL")
    return spark.table(PLACES_TABLE).join(floors_df.hint("merge"), "cell")
