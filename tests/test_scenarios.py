"""Check that a scenario sweep matches the individual plan for each sea level rise and shares shuffles across rises."""

import pytest

from highground.operators.allocation import MAX_PIVOTED_RISES
from highground.operators.flooding import stage_plan_sites
from highground.plans.evacuation import PLAN_COLUMNS, compute_moves
from highground.plans.scenarios import SCENARIO_RISES, sweep_rises
from highground.queries.evacuation import evacuation_scenario_sweep
from highground.rules import INTENDED_RULES, STANDARD_RULES
from highground.sources.readers import InputTables
from tests.compare import assert_same_rows, to_sorted_rows
from tests.plans import measured_work
from tests.worlds import World


@pytest.fixture(scope="module")
def coast(spark, tmp_path_factory):
    """Return tables of places that flood at different rises, with duplicated rows and synthetic names and populations."""
    world = World()
    for _ in range(2):
        world.place(1, (0, 0), "Twin", 0)
        world.place(2, (19, 0), "Twin", 5, population="40")
        world.place(3, (2, 0), None, 0)
        world.place(4, (17, 0), "", 5, population="unknown")
        world.place(5, (4, 0), "Unmeasured", None)
        world.place(6, (900, 0), "Remote", 30)
        world.place(7, None, "Nowhere", 0)
        world.city(10, (5, 0), "Low", 6)
        world.city(11, (40, 0), None, 90)
        world.harbour(20, (20, 0))
    return InputTables(spark, world.write(tmp_path_factory.mktemp("coast")))


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, INTENDED_RULES], ids=["standard", "intended"]
)
def test_sweep_matches_individual_plans_on_edge_cases(spark, coast, tmp_path, rules):
    sites = stage_plan_sites(coast.elements, coast.points, 50, rules)
    plans = {
        rise: to_sorted_rows(compute_moves(sites, rise, rules).select(*PLAN_COLUMNS))
        for rise in (0, 5, 50)
    }
    assert all(plans.values())
    # The highest rise floods every city, so it produces no plan rows.
    actual_df = sweep_rises(
        coast.elements, coast.points, str(tmp_path), [96, *plans], rules
    )
    assert_same_rows(
        actual_df, [(rise, *row) for rise, rows in plans.items() for row in rows]
    )


@pytest.mark.parametrize("count", [1, MAX_PIVOTED_RISES, MAX_PIVOTED_RISES + 1])
def test_sweep_returns_plan_per_rise_for_any_number_of_rises(coast, tmp_path, count):
    rises = range(6, 6 + count)
    land_rows = [("Twin", 30, None), ("", None, None), ("Low", 750, None)]
    sea_rows = [
        ("Twin", 10, "Waterworld"),
        ("", None, "Waterworld"),
        ("Low", 250, "Waterworld"),
    ]
    actual_df = sweep_rises(coast.elements, coast.points, str(tmp_path), rises)
    assert_same_rows(
        actual_df, [(rise, *row) for rise in rises for row in land_rows + sea_rows]
    )


def test_sweep_shares_shuffles_across_rises(spark, tmp_path):
    world, num_places = World(), 400
    for place in range(num_places):
        world.place(place, (place % 20, place // 20), f"Village {place}", 0)
    world.city(1000, (25, 0), "High", 100)
    world.harbour(1001, (100, 0))
    data_dir = world.write(tmp_path)
    num_moves = num_places * len(SCENARIO_RISES)
    with measured_work(spark, tmp_path / "log") as metrics:
        assert evacuation_scenario_sweep(spark, data_dir).count() == num_moves
    assert metrics.rows_shuffled < 2.9 * num_moves
