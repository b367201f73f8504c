"""Emergency shelter selection by greedy maximum coverage of evacuees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.rise import is_dry
from highground.functions.sql import named_exprs
from highground.operators.flooding import is_flooded
from highground.operators.links import join_cells_within_distance
from highground.operators.staging import StagingScope, stage


def select_shelters(
    places: DataFrame, rise: int, max_shelters: int = 20, max_steps: int = 10
) -> DataFrame:
    """Greedily select dry places as shelters, each covering the most flooded people not yet covered.

    The result matches the sequential greedy algorithm, but each iteration selects a batch: a site that
    outranks every site it shares a flooded cell with keeps its marginal gain regardless of other selections.
    Gains never increase, so once ``max_shelters`` sites are selected, sites with lower gains are pruned.
    """
    places = stage(places)
    demand = (
        places.filter(f"people > 0 AND {is_flooded(rise)}")
        .groupBy(*named_exprs(from_cell="cell"))
        .agg(*named_exprs(places="count(*)", people="sum(people)"))
    )
    sites = (
        places.filter(is_dry(rise))
        .groupBy(*named_exprs(to_cell="cell"))
        .agg(*named_exprs(site_id="min(node_id)"))
    )
    coverage = join_cells_within_distance(demand, sites, max_steps).select(
        "site_id", "from_cell", "places", "people"
    )

    selected_sites = places.sparkSession.range(0).selectExpr(
        "id AS site_id", "id AS new_places", "id AS new_people"
    )
    min_gain = 0
    with StagingScope() as staging:
        while True:
            gains = coverage.selectExpr(
                "*",
                "sum(places) OVER (PARTITION BY site_id) AS new_places",
                "sum(people) OVER (PARTITION BY site_id) AS new_people",
            ).filter(f"new_people >= {min_gain}")
            gains, metrics = staging.stage_and_measure("gains", gains, links="count(*)")
            if not metrics["links"]:
                return stage(selected_sites).selectExpr(
                    "row_number() OVER (ORDER BY new_people DESC, site_id) AS pick", "*"
                )
            covered_cells = staging.stage("covered", _find_dominant_site_cells(gains))
            selected_sites, metrics = staging.stage_and_measure(
                "picks",
                _select_top_sites(
                    selected_sites.unionByName(
                        covered_cells.select(*selected_sites.columns).distinct()
                    ),
                    max_shelters,
                ),
                weakest=f"IF(count(*) = {max_shelters}, min(new_people), 0)",
            )
            min_gain = metrics["weakest"]
            coverage = (
                gains.filter(f"new_people >= {min_gain}")
                .join(covered_cells, "from_cell", "anti")
                .select(*coverage.columns)
            )


def _find_dominant_site_cells(gains: DataFrame) -> DataFrame:
    """Return the cells covered by sites that rank first by marginal gain in every cell they cover."""
    return (
        gains.groupBy("from_cell", "places")
        .agg(
            *named_exprs(
                best="min(struct(-new_people, site_id, new_places, new_people))"
            )
        )
        .select(
            "from_cell", "places", "best.site_id", "best.new_places", "best.new_people"
        )
        .selectExpr("*", "sum(places) OVER (PARTITION BY site_id) AS won_places")
        .filter("won_places = new_places")
    )


def _select_top_sites(sites: DataFrame, count: int) -> DataFrame:
    return sites.orderBy(F.desc("new_people"), "site_id").limit(count)
