"""The evacuation job: computes the plan and destination populations from a map, elevations and a sea level rise."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from highground.functions.rise import Rise, parse_rise, validate_rise
from highground.operators.allocation import (
    allocate_evacuees,
    build_departures,
    compute_population_change,
)
from highground.operators.flooding import stage_plan_sites
from highground.operators.grids import FLAT_GRID, Grid
from highground.operators.refuges import find_nearest_refuges
from highground.operators.staging import stage_and_measure
from highground.rules import STANDARD_RULES, PlanRules
from highground.sources.readers import read_elevation, read_map
from highground.sources.writers import write_orc

PLAN_COLUMNS = ("place", "num_evacuees", "destination")
PLAN_FOLDER = "plan"
POPULATION_FOLDER = "population"


class EvacuationResult(NamedTuple):
    """The outputs of a run, read back from storage, and the total number of evacuees."""

    plan: DataFrame
    populations: DataFrame
    total_evacuees: float | None


def compute_moves(
    sites: DataFrame,
    rise: Rise,
    rules: PlanRules = STANDARD_RULES,
    grid: Grid = FLAT_GRID,
    by: Sequence[str] = (),
    swept: Sequence[int] = (),
) -> DataFrame:
    """Compute the evacuees from each place to each destination, with a separate plan per group of ``by`` columns.

    Plans for the same sites at the ``swept`` rises share work; see :func:`find_nearest_refuges` and
    :func:`build_departures`.
    """
    refuges_df = find_nearest_refuges(
        sites, rise, rules=rules, grid=grid, by=by, swept=swept
    )
    return allocate_evacuees(build_departures(refuges_df, rules, by, swept), rules, by)


def plan_moves(
    elements: DataFrame,
    points: DataFrame,
    rise: int,
    rules: PlanRules = STANDARD_RULES,
    grid: Grid = FLAT_GRID,
) -> DataFrame:
    """Compute the moves of a single plan from the raw inputs; see :func:`allocate_evacuees` for the columns."""
    validate_rise(rise)
    return compute_moves(
        stage_plan_sites(elements, points, rise, rules, grid), rise, rules, grid
    )


def write_plan(moves: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/plan`` with the plan as ORC, sorted by place."""
    return write_orc(
        moves.select(*PLAN_COLUMNS).orderBy("place", "destination"),
        f"{output}/{PLAN_FOLDER}",
    )


def write_populations(moves: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/population`` with each destination's population before and after evacuation, as ORC."""
    return write_orc(compute_population_change(moves), f"{output}/{POPULATION_FOLDER}")


def run_evacuation(
    spark: SparkSession,
    map_path: str,
    elevation_path: str,
    output: str,
    rise: int | str,
    *,
    rules: PlanRules = STANDARD_RULES,
    grid: Grid = FLAT_GRID,
    map_format: str = "orc",
    on_written: Callable[[str], None] = lambda path: None,
) -> EvacuationResult:
    """Run the job end to end and overwrite ``<output>/plan`` and ``<output>/population``, both as ORC.

    The moves are deterministic and are fully materialized before either directory is modified. The job is
    therefore idempotent, and an interrupted run can be recovered by rerunning it.
    ``rise`` may be an unparsed string; an invalid value fails the job before any input is read.
    ``on_written`` is called with the path of each directory as soon as it is written.
    """
    rise = parse_rise(rise) if isinstance(rise, str) else validate_rise(rise)
    moves_df = plan_moves(
        read_map(spark, map_path, map_format),
        read_elevation(spark, elevation_path),
        rise,
        rules,
        grid,
    )
    moves_df, metrics = stage_and_measure(
        moves_df.select(*PLAN_COLUMNS, "old_population"), total="sum(num_evacuees)"
    )

    plan_df = write_plan(moves_df, output)
    on_written(f"{output}/{PLAN_FOLDER}")
    populations_df = write_populations(moves_df, output)
    on_written(f"{output}/{POPULATION_FOLDER}")
    logging.getLogger(__name__).info(
        "a rise of %d m moves %s people", rise, metrics["total"]
    )
    return EvacuationResult(plan_df, populations_df, metrics["total"])
