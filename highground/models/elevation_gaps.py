"""Impute the mean elevation of cells that have no valid measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from highground.functions import hexgrid
from highground.functions.spaces import HEX_GRID_SPACE
from highground.functions.sql import named_exprs
from highground.models.fitting import fit_linear
from highground.operators.flooding import assign_points_to_cells
from highground.operators.grids import FLAT_GRID
from highground.operators.nearest import nearest
from highground.operators.staging import stage_and_measure
from highground.operators.terrain import NO_DATA
from highground.operators.tiling import repartition_by_tile

# Mean elevations of the training cells at grid distances 1 and 2. Together they capture terrain curvature.
RING_FEATURES = ("coalesce(ring_1, ring_2)", "coalesce(ring_2, ring_1)")


def predict_elevations(points: DataFrame) -> DataFrame:
    """Return each cell's ``measured`` mean elevation and, unless its ``split`` is ``train``, a ``predicted`` one.

    An evenly spaced 10% of the measured cells is held out as ``test``. The rest are used to fit a
    regression on the two rings around each cell. A cell with no training cell in either ring falls
    back to the elevation of the nearest training cell, or to sea level if there are none.
    """
    is_holdout = (
        f"pmod({hexgrid.cell_q('cell')} + 3 * {hexgrid.cell_r('cell')}, 10) = 0"
    )
    offsets = ", ".join(
        f"struct({offset}L, {0 if not offset else 1 if offset in hexgrid.ADJACENT_OFFSETS else 2})"
        for offset in hexgrid.grid_disk_offsets(2)
    )
    # Only training cells contribute their elevation to the features of neighbouring cells.
    target_offsets = (
        f"IF(height IS NULL OR {is_holdout}, array(struct(0L, 0)), array({offsets}))"
    )
    heights = (
        assign_points_to_cells(points)
        .groupBy("cell")
        .agg(*named_exprs(height=f"avg(nullif(elevation, {NO_DATA}))"))
    )
    cells = (
        repartition_by_tile(heights)
        .selectExpr("*", f"inline({target_offsets}) AS (offset, steps)")
        .groupBy(*named_exprs(cell="cell + offset"))
        .agg(
            *named_exprs(
                closest="min(steps)",
                measured="min(height) FILTER (WHERE steps = 0)",
                ring_1="avg(height) FILTER (WHERE steps = 1)",
                ring_2="avg(height) FILTER (WHERE steps = 2)",
            )
        )
        .filter("closest = 0")
        .selectExpr(
            "*",
            f"CASE WHEN measured IS NULL THEN 'unknown' WHEN {is_holdout} THEN 'test' ELSE 'train' END AS split",
            f"{RING_FEATURES[0]} IS NULL AS isolated",
        )
    )
    is_train_example = "split = 'train' AND NOT isolated"
    needs_fallback = "split != 'train' AND isolated"
    cells, counts = stage_and_measure(
        cells,
        examples=f"count_if({is_train_example})",
        remote=f"count_if({needs_fallback})",
    )

    prediction_expr = (
        fit_linear(cells.filter(is_train_example), RING_FEATURES, "measured")
        if counts["examples"]
        else RING_FEATURES[0]
    )
    predictions = cells.filter(f"NOT ({needs_fallback})").selectExpr(
        "cell",
        "split",
        "measured",
        f"IF(split = 'train', NULL, {prediction_expr}) AS predicted",
    )
    if counts["remote"]:
        isolated_df = FLAT_GRID.as_sources(
            cells.filter(needs_fallback).select("cell", "split", "measured")
        )
        train_df = FLAT_GRID.as_sources(cells.filter("split = 'train'")).selectExpr(
            "q", "r", "measured AS nearest_height"
        )
        fallback_df = nearest(
            isolated_df, train_df, HEX_GRID_SPACE, key=["cell"], ties=["nearest_height"]
        )
        predictions = predictions.unionByName(
            fallback_df.selectExpr(
                "cell", "split", "measured", "coalesce(nearest_height, 0) AS predicted"
            )
        )
    return predictions.selectExpr(
        *hexgrid.axial_coordinates("cell"), "split", "measured", "predicted"
    )
