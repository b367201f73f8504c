"""Approximate min-cost max-flow relocation: house nearly as many people as possible with near-minimal travel.

This runs an auction algorithm (Bertsekas and Castañón, 1989) between cells, so a crowded cell is a single
bidder. People bid for the city with the lowest distance plus price, as long as that is below the reward for
being housed, and an oversubscribed city raises its price. Each iteration runs the auction in all tiles in
parallel. The tile boundaries then shift, so that bids for a city in an adjacent tile can reach it.

The prices provide the stopping criteria:

* No housed person could save more than ``BID_INCREMENT`` of their distance by moving. Once the people still
  waiting could gain no more than ``REGRET_TOLERANCE`` of the total travel, duality bounds that travel within
  ``1 / (1 - BID_INCREMENT - REGRET_TOLERANCE)`` of the minimum needed to move the most people.
* For any price threshold, the maximum flow is at most the capacity of the cities at or above it, plus the
  people who can reach a cheaper city. The reward doubles until ``MIN_RELOCATED_SHARE`` of that bound is housed,
  or until the unhoused share, which is at most ``max_distance / reward``, is guaranteed to be small enough.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from highground.functions.sql import double, named_exprs
from highground.kernels.auction import run_auction
from highground.operators.capacity import MAX_RELOCATION_DISTANCE
from highground.operators.ranking import with_running_total
from highground.operators.staging import StagingScope, prepare_lookup, stage
from highground.operators.tiling import (
    TILE_SIDE,
    group_for_kernel,
    replicate_to_overlapping_tiles,
)

BID_INCREMENT = 0.06
REGRET_TOLERANCE = 0.03
MIN_RELOCATED_SHARE = 0.96
# Prices at which the max-flow bound is evaluated, as fractions of the reward.
PRICE_THRESHOLDS = tuple(eighths / 8 for eighths in range(9))

# With three tilings offset by a third each, any region up to a third of a tile wide fits in a tile of one of them.
NUM_TILE_SHIFTS = 3
# Skew limits: the salt buckets (lanes) for a cell's running total, and the people per chunk (convoy) of a large flow.
NUM_LANES = 256
CONVOY_PEOPLE = 1 << 20

_MARKET_SCHEMA = "role string, from_cell bigint, to_cell bigint, people bigint, price double, distance int, lowest_price double"


def relocate_with_least_travel(
    parties: DataFrame,
    max_distance: int = MAX_RELOCATION_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Compute the ``evacuees`` sent from each ``place_id`` to each ``city_id``, with the ``distance`` in steps.

    Houses at least 96% of the people who can be housed, with at most 1.1 times the travel needed to house
    them all. ``tile_side`` controls how the work is partitioned and does not affect these bounds.
    """
    parties = stage(parties)
    cells_df = parties.groupBy("cell", "is_city").agg(
        *named_exprs(people="sum(people)")
    )
    with StagingScope() as staging:
        flows_df = stage(_run_auction(cells_df, max_distance, tile_side, staging))
    return _disaggregate_flows(flows_df, parties)


def _run_auction(
    cells: DataFrame, max_distance: int, tile_side: int, staging: StagingScope
) -> DataFrame:
    """Run the auction to convergence and return the ``flow`` and ``distance`` per ``from_cell`` and ``to_cell``."""
    market_df = cells.selectExpr(
        "IF(is_city, 'city', 'waiting') AS role",
        "cell AS from_cell",
        "cell AS to_cell",
        "people",
        "0D AS price",
    )
    reward = 2.0 * max_distance
    for iteration in count():
        market_df, metrics = staging.stage_and_measure(
            "market",
            _run_tile_auctions(
                market_df,
                max_distance,
                reward,
                tile_side,
                shift=iteration % NUM_TILE_SHIFTS * tile_side // NUM_TILE_SHIFTS,
            ),
            moved=_sum_if_expr("people", "role = 'housed'"),
            travel=_sum_if_expr("CAST(people AS DOUBLE) * distance", "role = 'housed'"),
            regret=_sum_if_expr(
                f"people * greatest({double(reward)} - distance - price, 0)",
                "role = 'waiting'",
            ),
            movable=f"least({', '.join(_max_flow_bound_expr(threshold * reward) for threshold in PRICE_THRESHOLDS)})",
        )
        if metrics["regret"] > REGRET_TOLERANCE * metrics["travel"]:
            continue
        if (
            metrics["moved"] >= MIN_RELOCATED_SHARE * metrics["movable"]
            or max_distance / reward <= 1 - MIN_RELOCATED_SHARE
        ):
            return market_df.filter("role = 'housed'").selectExpr(
                "from_cell", "to_cell", "distance", "people AS flow"
            )
        reward *= 2


def _sum_if_expr(amount: str, condition: str) -> str:
    return f"coalesce(sum(IF({condition}, {amount}, 0)), 0)"


def _max_flow_bound_expr(price: float) -> str:
    return _sum_if_expr(
        "people",
        f"IF(role = 'city', price >= {double(price)}, lowest_price < {double(price)})",
    )


def _run_tile_auctions(
    market: DataFrame, max_distance: int, reward: float, tile_side: int, shift: int
) -> DataFrame:
    """Run one auction per tile, grouping bidders by the tile of their assigned or preferred city.

    Cities are replicated to nearby tiles, so each tile has the prices of all cities its bidders can reach.
    """
    tiled_df = replicate_to_overlapping_tiles(
        market,
        "to_cell",
        tile_side,
        margin=f"IF(role = 'city', {2 * max_distance}, 0)",
        shift=shift,
    )
    return group_for_kernel(
        tiled_df.selectExpr("*", "outside = 0 AS home"), "tile"
    ).applyInArrow(
        lambda tile: run_auction(
            tile, max_distance, reward, BID_INCREMENT, REGRET_TOLERANCE / 2
        ),
        _MARKET_SCHEMA,
    )


def _disaggregate_flows(flows: DataFrame, parties: DataFrame) -> DataFrame:
    """Split cell-to-cell flows into place-to-city flows.

    Running totals over a cell's parties (places or cities) and over its flows give each of them an offset
    range. Intersecting those ranges assigns every party an interval in one or more flows. Each segment of a flow
    then belongs to one place and one city, so ``m`` places and ``n`` cities produce fewer than ``m + n`` rows.
    """
    salted_df = parties.selectExpr("*", f"pmod(xxhash64(node_id), {NUM_LANES}) AS lane")
    party_offsets_df = with_running_total(
        salted_df, ["cell"], ["lane"], ["node_id"], "people"
    )
    flow_offsets_df = flows.selectExpr(
        "*", "explode(array(from_cell, to_cell)) AS cell"
    ).selectExpr(
        "*",
        "sum(flow) OVER (PARTITION BY cell ORDER BY from_cell, to_cell) - flow AS flow_start",
    )
    intervals_df = (
        stage(party_offsets_df)
        .join(prepare_lookup(flow_offsets_df), "cell")
        .selectExpr(
            "*",
            "greatest(before - flow_start, 0) AS low",
            "least(before + people - flow_start, flow) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "*",
            f"explode(sequence(low - low % {CONVOY_PEOPLE}, high - 1, {CONVOY_PEOPLE}L)) AS convoy",
        )
        .selectExpr(
            "*",
            "greatest(low, convoy) AS first_seat",
            f"least(high, convoy + {CONVOY_PEOPLE}) AS end_seat",
        )
    )
    flow_window = (
        "OVER (PARTITION BY from_cell, to_cell, convoy ORDER BY first_seat, is_city)"
    )
    return (
        intervals_df.selectExpr(
            f"last(IF(is_city, NULL, node_id)) IGNORE NULLS {flow_window} AS place_id",
            f"last(IF(is_city, node_id, NULL)) IGNORE NULLS {flow_window} AS city_id",
            "distance",
            f"coalesce(lead(first_seat) {flow_window}, end_seat) - first_seat AS evacuees",
        )
        .filter("evacuees > 0")
        .groupBy("place_id", "city_id", "distance")
        .agg(*named_exprs(evacuees="CAST(sum(evacuees) AS DOUBLE)"))
    )
