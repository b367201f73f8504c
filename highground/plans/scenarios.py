"""Jobs that compute multiple plans in one run. The inputs are read once, and the plans share every join and shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from highground.functions.rise import validate_rise
from highground.operators.areas import build_area_index, join_to_areas
from highground.operators.flooding import stage_plan_sites
from highground.operators.staging import stage, stage_and_measure
from highground.plans.evacuation import PLAN_COLUMNS, compute_moves
from highground.rules import STANDARD_RULES, PlanRules
from highground.sources.writers import write_orc

# Sea level rises, in metres.
SCENARIO_RISES = (0, 1, 2, 5, 10, 20, 50, 96)


def sweep_rises(
    elements: DataFrame,
    points: DataFrame,
    output: str,
    rises: Iterable[int] = SCENARIO_RISES,
    rules: PlanRules = STANDARD_RULES,
) -> DataFrame:
    """Write the plan for each rise to ``<output>/rise=<rise>``, leaving the partitions of other rises untouched."""
    rises = sorted({validate_rise(rise) for rise in rises})
    if not rises:
        raise ValueError("a sweep needs at least one rise")
    rises_sql = ", ".join(map(str, rises))
    scenarios_df = stage_plan_sites(elements, points, max(rises), rules).selectExpr(
        "*", f"explode(array({rises_sql})) AS rise"
    )
    plans_df = compute_moves(
        scenarios_df, "rise", rules, by=["rise"], swept=rises
    ).select(*PLAN_COLUMNS, "rise")
    plans_df, metrics = stage_and_measure(plans_df, rises="collect_set(rise)")

    writer = plans_df.orderBy("rise", "place", "destination").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.orc(output, mode="overwrite", partitionBy="rise")
    # Dynamic partition overwrite skips rises with no rows, so clear their stale plans explicitly.
    for rise in set(rises) - set(metrics["rises"]):
        write_orc(
            plans_df.filter(f"rise = {rise}").drop("rise"), f"{output}/rise={rise}"
        )
    written_df = plans_df.sparkSession.read.schema(plans_df.schema).orc(output)
    return written_df.filter(f"rise IN ({rises_sql})").select("rise", *PLAN_COLUMNS)


def plan_regions(
    elements: DataFrame,
    points: DataFrame,
    areas: DataFrame,
    output: str,
    rise: int,
    rules: PlanRules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite ``output`` with one plan per ``area_id=<id>`` partition, each computed only from that area's nodes."""
    validate_rise(rise)
    sites_df = stage_plan_sites(elements, points, rise, rules)
    plans_df = compute_moves(
        stage(join_to_areas(sites_df, build_area_index(areas))),
        rise,
        rules,
        by=["area_id"],
    )
    plans_df = plans_df.select("area_id", *PLAN_COLUMNS).orderBy(
        "area_id", "place", "destination"
    )
    return write_orc(plans_df, output, ["area_id"]).select(*plans_df.columns)
