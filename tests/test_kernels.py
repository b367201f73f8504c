"""Test the relocation kernels on generated inputs against slow, exact reference implementations, without Spark."""

import math
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from highground.kernels.auction import run_auction
from highground.kernels.waves import admit_in_waves
from highground.operators.capacity import MAX_RELOCATION_DISTANCE, GUARANTEED_WAVES
from highground.operators.transport import (
    MIN_RELOCATED_SHARE,
    BID_INCREMENT,
    REGRET_TOLERANCE,
)
from tests.compare import assert_same_rows
from tests.relocation_by_hand import compute_expected_admissions, solve_min_cost_flow
from tests.worlds import key

POPULATION_COUNTS = st.integers(1, 9) | st.integers(1, 2**31 - 1)


def cells(parity):
    """Return a strategy for cells in even (place) or odd (city) columns, so that no cell contains both."""
    return st.tuples(
        st.integers(-20, 20).map(lambda q: 2 * q + parity),
        st.sampled_from([-26, -1, 0, 1, 24]),
    )


def run_tile_admission(
    nodes, reach=MAX_RELOCATION_DISTANCE, home=lambda q: True, margin=0
):
    """Run wave admission on one tile: the nodes matching ``home`` plus a halo extending ``margin`` columns east."""
    rows = [
        {
            "node_id": node_id,
            "cell": key((q, r)),
            "people": population,
            "is_city": q % 2 == 1,
        }
        | {"home": home(q), "exposed": not home(q + reach - margin)}
        for node_id, ((q, r), population) in enumerate(nodes)
        if home(q - margin)
    ]
    return admit_in_waves(pa.Table.from_pylist(rows), reach)


@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.tuples(cells(0) | cells(1), POPULATION_COUNTS), min_size=1, max_size=40)
)
def test_wave_admissions_match_reference(nodes):
    places, cities = (
        {n: node for n, node in enumerate(nodes) if node[0][0] % 2 == parity}
        for parity in (0, 1)
    )
    assert_same_rows(
        run_tile_admission(nodes).select(["place_id", "city_id", "evacuees"]),
        compute_expected_admissions(places, cities),
    )


def test_guaranteed_tile_waves_match_global_result():
    for seed in range(400):
        rng = random.Random(seed)
        nodes = [
            ((0, 0), 1),
            *(
                ((rng.randrange(-6, 22), 0), rng.randint(1, 9))
                for _ in range(seed % 90)
            ),
        ]
        tile_rows = run_tile_admission(
            nodes, reach=3, home=lambda q: q <= 0, margin=15
        ).to_pylist()
        exact_waves = min(
            (row["sure_waves"] for row in tile_rows if row["wave"] is None),
            default=math.inf,
        )
        global_rows = run_tile_admission(nodes, reach=3).to_pylist()
        expected = [
            row
            for row in global_rows
            if nodes[row["place_id"]][0][0] <= 0 and row["wave"] <= exact_waves
        ]
        assert exact_waves >= GUARANTEED_WAVES
        assert_same_rows(
            (row.values() for row in tile_rows if row["wave"]),
            (row.values() for row in expected),
        )


@settings(deadline=None, derandomize=True, max_examples=60)
@given(
    *(
        st.dictionaries(cells(parity), POPULATION_COUNTS, min_size=1, max_size=8)
        for parity in (0, 1)
    )
)
def test_high_reward_auction_meets_flow_and_cost_bounds(places, cities):
    rows = [
        {
            "role": role,
            "from_cell": key(cell),
            "to_cell": key(cell),
            "people": population,
            "price": 0.0,
            "home": True,
        }
        for role, populations in (("waiting", places), ("city", cities))
        for cell, population in populations.items()
    ]
    result = run_auction(
        pa.Table.from_pylist(rows),
        MAX_RELOCATION_DISTANCE,
        MAX_RELOCATION_DISTANCE / (1 - MIN_RELOCATED_SHARE),
        BID_INCREMENT,
        REGRET_TOLERANCE,
    )
    assignments = [row for row in result.to_pylist() if row["role"] == "housed"]

    for cell, population in (places | cities).items():
        assert (
            sum(
                row["people"]
                for row in assignments
                if key(cell) in (row["from_cell"], row["to_cell"])
            )
            <= population
        )
    max_flow, min_cost = solve_min_cost_flow(
        *({cell: (cell, side[cell]) for cell in side} for side in (places, cities))
    )
    assert sum(row["people"] for row in assignments) >= MIN_RELOCATED_SHARE * max_flow
    assert sum(row["people"] * row["distance"] for row in assignments) <= 1.1 * min_cost
