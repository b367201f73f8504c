"""The evacuation job and its variants."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from highground.functions.rise import MAX_RISE, InvalidRiseError, validate_rise
from highground.operators import allocation
from highground.operators.arguments import validate_arguments
from highground.operators.elements import IS_HARBOUR, is_place
from highground.operators.flooding import stage_plan_sites
from highground.operators.grids import FLAT_GRID, Grid
from highground.operators.refuges import find_nearest_refuges
from highground.operators.sphere_grid import SphereGrid
from highground.operators.versions import get_nodes_as_of
from highground.plans import evacuation as job
from highground.plans.scenarios import SCENARIO_RISES, plan_regions, sweep_rises
from highground.rules import DEFAULT_RISE, INTENDED_RULES
from highground.sources.readers import InputTables, read_elevation, read_map
from highground.sources.workspace import new_temp_path
from highground.sources.writers import map_as_orc, write_orc

DEFAULT_DAY = date(2024, 7, 1)


def evacuation_plan(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    output: str | None = None,
) -> DataFrame:
    """Build and write the evacuation plan for flooded places from the ORC map and the elevation data.

    Flooded places are deduplicated by name, keeping the one nearest to a safe city. If a harbour is no
    further than that city, or there is no harbour nearby, a quarter of the population is evacuated by sea.

    Returns:
        ``place``, ``num_evacuees`` and ``destination``, as written to ``<output>/plan``, sorted by place.
    """
    return job.write_plan(
        _plan_moves_from_orc(spark, data_dir, rise),
        output or new_temp_path(spark, "evacuation"),
    )


def destination_population_change(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    output: str | None = None,
) -> DataFrame:
    """Compute each destination's population before and after the evacuees arrive.

    Cities with the same name are grouped into one destination, whose old population is averaged over its
    incoming moves. The sea destination starts with a population of 0. Cities with no incoming moves are omitted.

    Returns:
        ``destination``, ``old_population`` and ``new_population``, as written to ``<output>/population``.
    """
    return job.write_populations(
        _plan_moves_from_orc(spark, data_dir, rise),
        output or new_temp_path(spark, "evacuation"),
    )


def total_evacuees(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Compute the total number of evacuees in the plan.

    Returns:
        One row with ``total_evacuees``, which is null if no place in the plan has a parseable population.
    """
    tables = InputTables(spark, data_dir)
    return allocation.count_evacuees(
        stage_plan_sites(tables.elements, tables.points, rise), rise
    )


def evacuation_plan_intended_rules(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    output: str | None = None,
) -> DataFrame:
    """Build the evacuation plan using the intended rules.

    Hamlets are included, places are not deduplicated by name, and evacuation by sea requires a harbour.

    Returns:
        ``place_id``, ``route`` (``city`` or ``harbour``), ``city_id`` (null for the harbour route) and
        ``num_evacuees``, as written to ``output`` in ORC.
    """
    tables = InputTables(spark, data_dir)
    moves_df = job.plan_moves(tables.elements, tables.points, rise, INTENDED_RULES)
    plan_df = moves_df.select("place_id", "route", "city_id", "num_evacuees")
    return write_orc(plan_df, output or new_temp_path(spark, "evacuation"))


def evacuation_plan_spherical_grid(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    output: str | None = None,
) -> DataFrame:
    """Build the plan on a spherical hexagonal grid, which handles the antimeridian and avoids polar distortion.

    Cells use resolution 7 (about 5 square kilometres each), and neighbourhoods use cells of resolution 1.

    Returns:
        ``place``, ``num_evacuees`` and ``destination``, as written to ``<output>/plan``, sorted by place.
    """
    moves_df = _plan_moves_from_orc(spark, data_dir, rise, SphereGrid())
    return job.write_plan(moves_df, output or new_temp_path(spark, "evacuation"))


def evacuation_plan_as_of(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    day: date = DEFAULT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Build the plan from the map as of the start of a UTC day, to audit or reproduce an earlier plan.

    The map is the snapshot plus every edit made before ``day``, including edits that arrived late in the
    change feed. A day that isn't later than the snapshot's last edit is rejected.

    Returns:
        ``place``, ``num_evacuees`` and ``destination``, as written to ``<output>/plan``, sorted by place.
    """
    tables = InputTables(spark, data_dir)
    nodes_df = get_nodes_as_of(
        tables.elements, tables.changes, day, ever=f"{is_place()} OR {IS_HARBOUR}"
    )
    return job.write_plan(
        job.plan_moves(nodes_df, tables.points, rise),
        output or new_temp_path(spark, "evacuation"),
    )


def evacuation_job_rerun(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure and rerun on the same output directories, which must then match a single 50-metre run.

    The job runs at 20 metres, fails between its two writes at 50 metres, is rerun, and is
    finally given an out-of-range rise that it must reject.

    Returns:
        The union of both outputs: ``dataset`` (``plan`` or ``population``), ``place``, ``destination``,
        ``num_evacuees``, ``old_population`` and ``new_population``, null where a dataset lacks the column.
    """
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "evacuation")
    with map_as_orc(tables) as map_path:
        run_job = partial(
            job.run_evacuation, spark, map_path, tables.path("elevation_points"), output
        )
        run_job("20")
        with suppress(_SimulatedFailure):
            run_job("50", on_written=_simulate_failure)
        run_job("50")
        with suppress(InvalidRiseError):
            run_job(str(MAX_RISE + 1))
    plan_df = spark.read.orc(f"{output}/{job.PLAN_FOLDER}")
    populations_df = spark.read.orc(f"{output}/{job.POPULATION_FOLDER}")
    return plan_df.selectExpr(
        "'plan' AS dataset", "place", "destination", "num_evacuees"
    ).unionByName(
        populations_df.selectExpr("'population' AS dataset", "*"),
        allowMissingColumns=True,
    )


def evacuation_scenario_sweep(
    spark: SparkSession,
    data_dir: str,
    rises: Iterable[int] = SCENARIO_RISES,
    output: str | None = None,
) -> DataFrame:
    """Build plans for several rises in one run. A destination in one scenario may be evacuated in another.

    Returns:
        ``rise``, ``place``, ``num_evacuees`` and ``destination``, as written to ``<output>/rise=<rise>``.
        Partitions for other rises are left unchanged.
    """
    tables = InputTables(spark, data_dir)
    return sweep_rises(
        tables.elements,
        tables.points,
        output or new_temp_path(spark, "scenarios"),
        rises,
    )


def regional_evacuation_runs(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    output: str | None = None,
) -> DataFrame:
    """Build an independent plan for each area, from district level to the whole planet.

    Cities and harbours outside an area are ignored, but elevation points are not filtered by area.

    Returns:
        ``area_id``, ``place``, ``num_evacuees`` and ``destination``, as written to ``<output>/area_id=<id>``.
    """
    tables = InputTables(spark, data_dir)
    return plan_regions(
        tables.elements,
        tables.points,
        tables.areas,
        output or new_temp_path(spark, "regions"),
        rise,
    )


def city_and_harbour_distances(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Return the city and harbour distances that determine whether each place in the plan evacuates partly by sea.

    Returns:
        ``place``, ``place_id``, ``people``, ``city_id``, ``city_distance`` and ``harbour_distance``: the
        minimum grid distance from any flooded place with that name to a nearby harbour, or -1 if any of those
        places has no harbour nearby.
    """
    tables = InputTables(spark, data_dir)
    departures_df = allocation.build_departures(
        find_nearest_refuges(
            stage_plan_sites(tables.elements, tables.points, rise), rise
        )
    )
    return departures_df.select(
        "place", "place_id", "people", "city_id", "city_distance", "harbour_distance"
    )


def places_left_out_of_plan(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Find flooded or potentially flooded places that are excluded from the plan.

    Returns:
        ``place_id``, ``name``, ``people`` and the first matching ``reason``: ``no_elevation``, ``unnamed``,
        ``no_city`` (no safe city in range) or ``same_name`` (dropped when deduplicating by name).
    """
    tables = InputTables(spark, data_dir)
    return allocation.find_excluded_places(
        stage_plan_sites(tables.elements, tables.points, rise), rise
    )


def rise_argument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted rise argument using the same rules as the job's entry point.

    Returns:
        ``request_id``, ``status`` and ``rise``. The job uses the requested rise if the status is ``valid`` and
        0 metres if it is ``not_integer``. For ``missing``, ``padded`` and ``out_of_range`` the rise is null.
    """
    return (
        validate_arguments(InputTables(spark, data_dir).requests)
        .select("request_id", "status", "rise")
        .distinct()
    )


def _plan_moves_from_orc(
    spark: SparkSession, data_dir: str, rise: int, grid: Grid = FLAT_GRID
) -> DataFrame:
    """Plan moves from the ORC map. They depend on staged data, so a temporary map copy can be deleted on return."""
    validate_rise(rise)
    tables = InputTables(spark, data_dir)
    points_df = read_elevation(spark, tables.path("elevation_points"))
    with map_as_orc(tables) as map_path:
        return job.plan_moves(read_map(spark, map_path), points_df, rise, grid=grid)


class _SimulatedFailure(Exception):
    """Raised to interrupt the job when testing failure recovery."""


def _simulate_failure(path: str) -> None:
    raise _SimulatedFailure(path)
