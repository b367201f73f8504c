"""Test constrained relocation against slow, exact reference implementations."""

import math
import random
from collections import Counter

import pytest

from highground.kernels.waves import admit_in_waves
from highground.models.hubs import cluster_hubs
from highground.operators.capacity import relocate_within_capacity
from highground.operators.shelters import select_shelters
from highground.operators.tiling import TILE_SIDE
from highground.operators.transport import CONVOY_PEOPLE, relocate_with_least_travel
from highground.queries import relocation
from highground.queries.terms_sql import BASE_CTES
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.plans import measured_work
from tests.relocation_by_hand import (
    compute_expected_admissions,
    find_candidate_pairs,
    solve_min_cost_flow,
    select_sites_greedily,
)
from tests.worlds import create_df, key


def generate_places_and_cities(seed, count, length):
    """Generate places and cities as ``id: (cell, population)`` along a narrow strip, with one hot cell for each."""
    rng = random.Random(seed)
    ids = iter(rng.sample(range(10**10), 3 * count))

    def generate_nodes(num_cells, parity, max_population):
        cells = [
            (
                2 * rng.randrange(-length // 4, length // 4) + parity,
                rng.randrange(-9, 9),
            )
            for _ in range(num_cells)
        ]
        return {
            next(ids): (cell, rng.randint(1, max_population))
            for cell in cells + [cells[0]] * (num_cells // 3)
        }

    places = generate_nodes(count, 0, 300)
    cities = generate_nodes(count // 4, 1, 1200)
    return places | {-1: ((5000, 0), 7)}, cities | {-2: ((-5000, 0), 7)}


def load_places_and_cities(data_dir, destinations="safe"):
    sql = f"{BASE_CTES} SELECT id, q, r, people FROM"
    return (
        {
            node_id: ((q, r), population)
            for node_id, q, r, population in to_sorted_rows(
                run_sql(f"{sql} {table}", data_dir)
            )
        }
        for table in (
            "flooded WHERE people > 0",
            "safe WHERE people > 0" if destinations == "safe" else destinations,
        )
    )


def create_places_and_cities_df(spark, places, cities):
    rows = [
        (node_id, key(cell), population, node_id in cities)
        for node_id, (cell, population) in (places | cities).items()
    ]
    return create_df(
        spark, "node_id bigint, cell bigint, people bigint, is_city boolean", rows
    )


def test_wave_admissions_match_reference(spark):
    places, cities = generate_places_and_cities(600, 600, 200)
    assert_same_rows(
        relocate_within_capacity(create_places_and_cities_df(spark, places, cities)),
        compute_expected_admissions(places, cities),
    )


def test_relocation_across_many_tiles_uses_few_spark_jobs(spark, tmp_path):
    places, cities = generate_places_and_cities(5, 1500, 1600)
    with measured_work(spark, tmp_path / "log") as metrics:
        actual = to_sorted_rows(
            relocate_within_capacity(
                create_places_and_cities_df(spark, places, cities), tile_side=64
            )
        )
    assert_same_rows(actual, compute_expected_admissions(places, cities))
    assert 10 < metrics.jobs < 60


def test_pruning_hot_cells_preserves_admissions(spark):
    places, cities = generate_places_and_cities(4, 60, 100)
    places |= {node_id: ((0, 0), 500) for node_id in range(1, 600)}
    # Add an isolated place next to a hot cell of cities. It fills exactly three of them and overflows into a fourth.
    places[-3] = ((3000, 0), 31)
    cities |= {node_id: ((3001, 0), 10) for node_id in range(600, 900)}
    result_df = relocate_within_capacity(
        create_places_and_cities_df(spark, places, cities), long_queue=100
    )
    assert_same_rows(result_df, compute_expected_admissions(places, cities))


def enforce_max_tile_rows(monkeypatch, max_rows):
    def admit_with_size_check(tile, reach):
        if len(tile) > max_rows:
            raise ValueError(f"a task was given a tile of {len(tile)} rows")
        return admit_in_waves(tile, reach)

    monkeypatch.setattr(
        "highground.operators.capacity.admit_in_waves", admit_with_size_check
    )


def test_hot_cell_yields_same_rows_without_exceeding_task_row_limit(spark, monkeypatch):
    places, cities = generate_places_and_cities(9, 40, 100)
    places |= {node_id: ((0, 0), 1 + node_id % 50) for node_id in range(1, 900)}
    cities |= {node_id: ((3, 0), 20) for node_id in range(1000, 1080)} | {
        2000: ((21, 0), 100_000)
    }
    nodes_df = create_places_and_cities_df(spark, places, cities)
    single_task_rows = to_sorted_rows(relocate_within_capacity(nodes_df))
    enforce_max_tile_rows(monkeypatch, 200)
    actual = to_sorted_rows(
        relocate_within_capacity(nodes_df, long_queue=100, task_rows=200)
    )
    assert_same_rows(actual, single_task_rows)
    assert_same_rows(actual, compute_expected_admissions(places, cities))


def test_unmatched_places_and_unused_cities_in_hot_cells_are_excluded_from_tiles(
    spark, monkeypatch
):
    places = {node_id: ((0, 0), 5) for node_id in range(100)} | {100: ((3000, 0), 12)}
    cities = {node_id: ((3001, 0), 10) for node_id in range(200, 300)} | {
        300: ((1, 0), 12)
    }
    enforce_max_tile_rows(monkeypatch, 20)
    result_df = relocate_within_capacity(
        create_places_and_cities_df(spark, places, cities), task_rows=20
    )
    assert_same_rows(result_df, compute_expected_admissions(places, cities))


@pytest.mark.usefixtures("without_broadcasts")
def test_falls_back_to_joins_when_all_tiles_exceed_task_row_limit(spark, monkeypatch):
    places, cities = generate_places_and_cities(11, 16, 60)
    enforce_max_tile_rows(monkeypatch, 0)
    result_df = relocate_within_capacity(
        create_places_and_cities_df(spark, places, cities), task_rows=0
    )
    assert_same_rows(result_df, compute_expected_admissions(places, cities))


def test_wave_admissions_match_reference_on_dirty_data(spark, odd_dir):
    assert_same_rows(
        relocation.capacity_limited_relocation(spark, odd_dir),
        compute_expected_admissions(*load_places_and_cities(odd_dir)),
    )


def assert_nearly_optimal(result_df, places, cities):
    rows = result_df.collect()
    pair_distances = find_candidate_pairs(places, cities)
    allocated = Counter()
    assert len({(row.place_id, row.city_id) for row in rows}) == len(rows)
    for place_id, city_id, distance, evacuees in rows:
        assert evacuees > 0 and distance == pair_distances[place_id, city_id]
        allocated.update({place_id: evacuees, city_id: evacuees})
    assert all(
        allocated[node_id] <= population
        for node_id, (_, population) in (places | cities).items()
    )
    max_flow, min_cost = solve_min_cost_flow(places, cities)
    assert sum(row.evacuees for row in rows) >= 0.95 * max_flow
    assert sum(row.evacuees * row.distance for row in rows) <= 1.1 * min_cost


@pytest.mark.parametrize(
    "tile_side", [TILE_SIDE, 48], ids=["wide tiles", "narrow tiles"]
)
def test_least_travel_is_nearly_optimal(spark, tile_side):
    places, cities = generate_places_and_cities(7, 120, 400)
    result_df = relocate_with_least_travel(
        create_places_and_cities_df(spark, places, cities), tile_side=tile_side
    )
    assert_nearly_optimal(result_df, places, cities)


def test_reassigns_chain_of_places_to_relocate_one_more_place(spark):
    places = {n: ((26 * n, 0), 1000) for n in range(10)}
    cities = {100 + n: ((26 * n + 25, 0), 1000) for n in range(10)}
    assert_nearly_optimal(
        relocate_with_least_travel(create_places_and_cities_df(spark, places, cities)),
        places,
        cities,
    )


def test_large_flows_between_hot_cells_split_into_few_integer_allocations(spark):
    rng = random.Random(8)
    places = {n: ((0, n % 2), rng.randint(1, 3 * CONVOY_PEOPLE)) for n in range(30)}
    cities = {
        100 + n: ((5, n % 3), rng.randint(1, 3 * CONVOY_PEOPLE)) for n in range(20)
    }
    result_df = relocate_with_least_travel(
        create_places_and_cities_df(spark, places, cities)
    ).checkpoint()
    assert_nearly_optimal(result_df, places, cities)
    assert (
        result_df.count() < len(places) + len(cities) + 6
        and result_df.filter("evacuees % 1 > 0").isEmpty()
    )


def test_least_travel_is_nearly_optimal_on_dirty_data(spark, odd_dir):
    assert_nearly_optimal(
        relocation.least_travel_relocation(spark, odd_dir),
        *load_places_and_cities(odd_dir),
    )


def test_shelter_selection_matches_greedy_reference(spark):
    places, sites = generate_places_and_cities(3, 500, 600)
    places = {
        node_id: (cell, 1 + population % 3)
        for node_id, (cell, population) in places.items()
    }
    nodes_df = create_places_and_cities_df(spark, places, sites).selectExpr(
        "*", "'town' AS kind", "IF(is_city, 11, 10) AS cell_floor"
    )
    assert_same_rows(
        select_shelters(nodes_df, 10), select_sites_greedily(places, sites, 20)
    )


def test_shelter_selection_stops_when_no_site_adds_coverage(spark, odd_dir):
    expected = list(
        select_sites_greedily(
            *load_places_and_cities(odd_dir, "places WHERE cell_floor > 10"), 20
        )
    )
    assert 0 < len(expected) < 20
    assert_same_rows(relocation.shelter_site_selection(spark, odd_dir), expected)


def assert_hubs_converged(result_df, places, num_hubs):
    rows = result_df.collect()
    assert sorted(row.place_id for row in rows) == sorted(places)
    hubs = {row.hub: (row.hub_lat, row.hub_lon) for row in rows}
    assert (
        sorted(hubs) == list(range(1, num_hubs + 1))
        and len(set(hubs.values())) == num_hubs
    )
    cost = cost_reduction = 0
    for hub, centre in hubs.items():
        members = [places[row.place_id] for row in rows if row.hub == hub]
        for coords, _ in members:
            assert all(
                math.dist(coords, centre) <= math.dist(coords, other) + 1e-12
                for other in hubs.values()
            )
        weight = sum(population for _, population in members)
        centroid = [
            sum(coords[axis] * population for coords, population in members) / weight
            for axis in (0, 1)
        ]
        cost += sum(
            population * math.dist(coords, centre) ** 2
            for coords, population in members
        )
        cost_reduction += weight * math.dist(centroid, centre) ** 2
    assert cost_reduction <= 0.01 * cost + 1e-12


def test_hub_clustering_converges_on_dirty_data(spark, odd_dir):
    flooded_rows = to_sorted_rows(
        run_sql(
            f"{BASE_CTES} SELECT id, lat, lon, people FROM flooded WHERE people > 0",
            odd_dir,
        )
    )
    places = {
        node_id: ((lat, lon), population)
        for node_id, lat, lon, population in flooded_rows
    }
    assert_hubs_converged(
        relocation.evacuation_hub_clusters(spark, odd_dir), places, 20
    )


@pytest.mark.parametrize("positions", [1, 20, 22])
def test_no_empty_clusters_with_few_or_skewed_positions(spark, positions):
    places = {
        node_id: ((80 * 0.3 ** (node_id % positions), 1.0), 1 + node_id)
        for node_id in range(60)
    }
    rows = [
        (node_id, *coords, population)
        for node_id, (coords, population) in places.items()
    ]
    places_df = create_df(
        spark, "node_id bigint, lat double, lon double, people int", rows
    )
    result_df = cluster_hubs(
        places_df.selectExpr("*", "'town' AS kind", "0 AS cell_floor"), 10
    )
    assert_hubs_converged(result_df, places, min(positions, 20))
