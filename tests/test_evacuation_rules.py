"""Test each evacuation rule in its own scenario. Scenarios are spaced far enough apart not to interact."""

import pytest

from highground.operators.allocation import compute_population_change
from highground.plans.evacuation import plan_moves
from highground.queries.evacuation import places_left_out_of_plan, total_evacuees
from highground.rules import INTENDED_RULES, PlanRules
from highground.sources.readers import InputTables
from tests.worlds import World

COARSE_STEPS = 343
SEA_NAME = "Waterworld"


def make_scenario(index):
    """Return a function mapping an eastward offset from a coarse cell's centre to axial coordinates.

    The nearby search range ends 514 steps from the centre.
    """
    q = (index % 5 - 2) * 9 * COARSE_STEPS
    r = (index // 5 - 1) * 9 * COARSE_STEPS
    return lambda offset: (q + offset, r)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    world = World()

    cell_at = make_scenario(0)
    world.city(1, cell_at(0), "Centre")
    world.harbour(2, cell_at(20))
    world.place(3, cell_at(10), "Tied", 10, population="3")
    world.place(4, cell_at(9), "Inland", -9999)
    world.place(5, cell_at(8), "Dry", 11)
    world.place(6, cell_at(7), "Unmeasured", None)
    world.place(7, cell_at(6), None, 0)
    world.place(8, cell_at(5), "", 0)
    world.place(9, cell_at(4), "Uncounted", 0, population="many")
    world.place(10, cell_at(3), "Misspelt", 0, "halmet")
    world.place(11, cell_at(2), "Hamlet", 0, "hamlet")
    world.place(12, cell_at(-1), "No harbour", 0, harbour="no")
    world.place(13, cell_at(-2), "Without population", 0, population=None)
    world.place(14, cell_at(-3), "Beside a ditch", 80)
    world.point(cell_at(-3.2), 2)
    world.place(15, cell_at(-4), "Clouded", None)
    world.point(cell_at(-4), None)

    cell_at = make_scenario(1)
    world.city(20, cell_at(0), "Landlocked", population="1e3")
    world.place(21, cell_at(1), "Harbourless", 0)

    cell_at = make_scenario(2)
    world.city(31, cell_at(-5), "Second")
    world.city(30, cell_at(5), "First")
    world.place(32, cell_at(0), "Between", 0)
    world.place(34, cell_at(7), "Twin", 0, population="40")
    world.place(33, cell_at(99), "Twin", 0, population="999")
    world.place(35, cell_at(100), "Port city", 50, "city", harbour="yes")

    cell_at = make_scenario(3)
    world.place(40, cell_at(170), "Loyal", 0)
    world.city(41, cell_at(-300), "Nearby but far")
    world.city(42, cell_at(520), "Close but outside")

    cell_at = make_scenario(4)
    world.place(50, cell_at(170), "Widened", 0)
    world.city(51, cell_at(-300), None)
    world.city(52, cell_at(520), "Outside")
    world.place(53, cell_at(-301), "To the unnamed", 0)

    cell_at = make_scenario(5)
    world.city(60, cell_at(1000), "At the limit")
    world.place(61, cell_at(0), "Just in reach", 0)
    world.place(62, cell_at(-1), "Just out of reach", 0)

    cell_at = make_scenario(6)
    world.city(70, cell_at(0), "Same", population="1000")
    world.city(71, cell_at(50), "Same", population="4000")
    world.city(72, cell_at(100), "Vague", population="unknown")
    world.harbour(73, cell_at(400))
    for node_id, offset in ((74, 1), (75, 2), (76, 51), (77, 101)):
        world.place(node_id, cell_at(offset), f"Suburb {node_id}", 0)

    return InputTables(spark, world.write(tmp_path_factory.mktemp("scenes")))


@pytest.fixture(scope="module")
def moves(tables):
    return plan_moves(tables.elements, tables.points, 10).checkpoint()


def group_by_place(moves):
    plan = {}
    for move in moves.collect():
        plan.setdefault(move.place, []).append((move.destination, move.num_evacuees))
    return plan


@pytest.fixture(scope="module")
def plan(moves):
    return group_by_place(moves)


@pytest.fixture(scope="module")
def intended(tables):
    return group_by_place(
        plan_moves(tables.elements, tables.points, 10, INTENDED_RULES)
    )


@pytest.fixture(scope="module")
def populations(moves):
    return {
        destination: values
        for destination, *values in compute_population_change(moves).collect()
    }


def test_equidistant_harbour_receives_unrounded_quarter_share(plan):
    assert plan["Tied"] == [("Centre", 2.25), (SEA_NAME, 0.75)]


def test_city_closer_than_harbour_receives_all_evacuees(plan):
    assert plan["Inland"] == [("Centre", 100)]


def test_flooding_uses_minimum_cell_elevation(plan):
    assert "Beside a ditch" in plan
    assert not {"Dry", "Unmeasured", "Clouded"} & plan.keys()


def test_keeps_empty_names_and_drops_null_names(plan):
    assert "" in plan and None not in plan


def test_unparseable_population_yields_null_evacuees(plan):
    assert plan["Uncounted"] == [("Centre", None)]


def test_filters_place_nodes_by_tags(plan):
    assert "Misspelt" in plan
    assert not {"Hamlet", "No harbour", "Without population"} & plan.keys()


def test_harbour_share_applies_when_no_harbour_is_found(plan):
    assert plan["Harbourless"] == [("Landlocked", 75), (SEA_NAME, 25)]


def test_city_distance_ties_are_broken_by_smallest_id(plan):
    assert plan["Between"] == [("First", 100)]


def test_name_deduplication_keeps_place_nearest_to_city_and_uses_duplicates_harbour(
    plan,
):
    assert plan["Twin"] == [("First", 30), (SEA_NAME, 10)]


def test_prefers_city_in_neighbourhood_over_closer_city_outside(plan):
    assert plan["Loyal"][0] == ("Nearby but far", 75)


def test_unnamed_nearby_city_triggers_fallback_search_and_remains_a_candidate(plan):
    assert plan["Widened"][0] == ("Outside", 75)
    assert plan["To the unnamed"][0] == (None, 75)


def test_fallback_search_is_limited_to_1000_steps(plan):
    assert plan["Just in reach"][0] == ("At the limit", 75)
    assert "Just out of reach" not in plan


def test_same_name_city_populations_are_averaged_over_moves(populations):
    assert populations["Same"] == [2000, 2300]


def test_population_change_for_sea_unparseable_and_unused_destinations(
    populations, plan
):
    sea_evacuees = sum(
        evacuees
        for routes in plan.values()
        for destination, evacuees in routes
        if destination == SEA_NAME
    )
    assert populations[SEA_NAME] == [0, sea_evacuees]
    assert populations["Landlocked"] == [1000, 1075]
    assert populations["Vague"] == [None, None]
    assert "Second" not in populations


def test_total_evacuees_matches_plan_sum(spark, tables, plan):
    expected_total = sum(
        evacuees or 0 for routes in plan.values() for _, evacuees in routes
    )
    assert total_evacuees(spark, tables.folder).first().total_evacuees == expected_total


def test_every_excluded_place_has_a_reason(spark, tables):
    reasons = {
        row.place_id: row.reason
        for row in places_left_out_of_plan(spark, tables.folder).collect()
    }
    assert reasons == {
        6: "no_elevation",
        15: "no_elevation",
        7: "unnamed",
        33: "same_name",
        62: "no_city",
    }


def test_intended_rules_fix_known_quirks(intended):
    assert "Hamlet" in intended and "Misspelt" not in intended
    assert intended[None] == [("Centre", 100)]
    assert intended["Harbourless"] == [("Landlocked", 100)]
    assert intended["Widened"] == [(None, 100)]
    assert sorted(intended["Twin"]) == [
        ("First", 40),
        ("First", 749.25),
        (SEA_NAME, 249.75),
    ]


def test_harbour_share_destination_and_max_steps_are_configurable(tables):
    rules = PlanRules(
        harbour_share=0.5, harbour_destination="Noah's ark", max_steps=1001
    )
    plan = group_by_place(plan_moves(tables.elements, tables.points, 10, rules))
    assert plan["Just out of reach"] == [("At the limit", 50), ("Noah's ark", 50)]
