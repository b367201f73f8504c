"""Approximate queries based on sketches, sampling and ML models.

In model outputs, the ``split`` column marks each row as training data (``train``), held out for
evaluation (``test``) or unlabelled (``unknown``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.functions.rise import is_wet
from highground.functions.sql import named_exprs
from highground.models.elevation_gaps import predict_elevations
from highground.models.settlements import classify_settlements, estimate_populations
from highground.operators import sketches
from highground.operators.sampling import sample_per_group
from highground.operators.staging import stage
from highground.operators.terrain import IS_LAND
from highground.rules import DEFAULT_RISE
from highground.sources.readers import InputTables
from highground.sources.workspace import new_temp_path
from highground.sources.writers import write_parquet


def approx_tile_elevation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate land elevation quantiles per tile, to quickly identify tiles at risk from a sea level rise.

    Returns:
        ``tile``, the exact number of measured land ``points``, and ``p05``, ``p50`` and ``p95``, with a rank
        error of at most 0.2%.
    """
    return sketches.estimate_tile_quantiles(InputTables(spark, data_dir).points)


def approx_flooded_cell_counts(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Estimate, per area, the number of distinct cells that contain land and that contain flooded land.

    Returns:
        For each ``area_id`` with measured land: ``land_cells`` and ``flooded_cells``, typically accurate to 1%.
    """
    tables = InputTables(spark, data_dir)
    return sketches.estimate_area_cell_counts(tables.points, tables.areas, rise)


def approx_common_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent settlement names, for which a plan keyed by name drops the most places.

    Returns:
        ``name`` and its estimated ``occurrences``. Includes every name that appears in at least 0.2% of the
        named settlement rows, and none that appears in less than 0.1%.
    """
    return sketches.find_frequent_names(InputTables(spark, data_dir).elements)


def sampled_flooded_share(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    size: int = 500,
    output: str | None = None,
) -> DataFrame:
    """Estimate the flooded fraction of each tile's land from a random sample of its points.

    The sample is written to ``output``. It is deterministic for the same input rows, regardless of storage layout.

    Returns:
        ``tile``, the number of measured land ``points``, the ``sample_size`` and the sample's ``flooded_share``.
    """
    sample_df = stage(
        sample_per_group(
            InputTables(spark, data_dir).points.filter(IS_LAND), "tile", size
        )
    )
    write_parquet(
        sample_df.drop("group_rows"), output or new_temp_path(spark, "sample")
    )
    return sample_df.groupBy("tile").agg(
        *named_exprs(
            points="max(group_rows)",
            sample_size="CAST(count(*) AS INT)",
            flooded_share=f"count_if({is_wet(rise, 'elevation')}) / count(*)",
        )
    )


def population_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population of settlements with a missing or unparseable population tag from their other tags.

    Returns:
        For each city, town, village and hamlet: ``node_id``, ``split``, ``people`` and ``estimated_people``.
    """
    return estimate_populations(InputTables(spark, data_dir).elements)


def place_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify settlements whose place tag the plan doesn't recognise, based on their population and tags.

    Returns:
        For each settlement with a population: ``node_id``, its tagged ``kind``, ``split`` and ``predicted_kind``.
    """
    return classify_settlements(InputTables(spark, data_dir).elements)


def elevation_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a cell's mean elevation from the surrounding cells, to impute cells with no valid measurement.

    Returns:
        ``cell_q``, ``cell_r``, ``split``, the ``measured`` mean elevation and, for rows outside the training
        set, the ``predicted`` elevation.
    """
    return predict_elevations(InputTables(spark, data_dir).points)
