"""Test the nearest-neighbour join against a brute-force search."""

import math
import random

import pytest

from highground.functions.spaces import LAT_LON_SPACE, HEX_GRID_SPACE
from highground.operators.nearest import SMALL_BLOCK_COUNT, ZoneFilter, nearest
from highground.queries.refuges import approx_nearest_safe_city
from highground.queries.terms_sql import BASE_CTES
from highground.queries.terms_sql import steps as steps_sql
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.plans import count_join_output_rows
from tests.worlds import create_df, steps


def generate_clustered_cells(rng, count):
    """Generate clusters ranging from a single cell to continent scale, so that every block size has dense blocks."""
    clusters = [
        ((0, 0), 0),
        ((3, -2), 12),
        ((511, 512), 40),
        ((-4000, 900), 1500),
        ((9000, -5000), 3),
    ]
    return [
        (q + rng.randint(-spread, spread), r + rng.randint(-spread, spread))
        for (q, r), spread in rng.choices(clusters, k=count)
    ]


def find_nearest_brute_force(sources, targets, distance_fn, within, k):
    for source, group, *origin in sources:
        ranked = sorted(
            (distance_fn(origin, coords), target)
            for target, target_group, *coords in targets
            if target_group == group
        )
        ranked = [pair for pair in ranked if within is None or pair[0] <= within][
            :k
        ] or [(None, None)]
        for rank, (distance, target) in enumerate(ranked, start=1):
            yield source, target, distance, rank


def search(spark, sources, targets, space, **options):
    axes_schema = ", ".join(
        f"{axis} {'bigint' if space.hexagonal else 'double'}" for axis in space.axes
    )
    result_df = nearest(
        create_df(spark, f"source bigint, team bigint, {axes_schema}", sources),
        create_df(spark, f"target bigint, team bigint, {axes_schema}", targets),
        space,
        key=["source"],
        ties=["target"],
        by=["team"],
        **options,
    )
    return result_df.select("source", "target", "distance", "rank")


@pytest.mark.parametrize("stacked", [True, False], ids=["stacked", "one to a cell"])
@pytest.mark.parametrize(
    ("within", "k"), [(None, 1), (1000, 3), (512, 1), (7, 2), (0, 1)]
)
def test_hex_grid_search_matches_brute_force(spark, within, k, stacked):
    rng = random.Random(within)
    sources = [
        (n, rng.choice((0, 1, 2, None)), *cell)
        for n, cell in enumerate(generate_clustered_cells(rng, 300))
    ]
    sources += [(300, 0, -12175, 5454), (301, 0, 12175, -5454)]
    targets = [
        (n, rng.choice((0, 0, 0, 1)), *cell)
        for n, cell in enumerate(generate_clustered_cells(rng, 2500))
    ]
    if not stacked:
        targets = list({target[1:]: target for target in targets}.values())
    result_df = search(spark, sources, targets, HEX_GRID_SPACE, within=within, k=k)
    assert_same_rows(
        result_df, find_nearest_brute_force(sources, targets, steps, within, k)
    )


@pytest.mark.parametrize("k", [1, 3])
def test_euclidean_search_matches_brute_force_across_cluster_densities(spark, k):
    rng = random.Random(2)

    def generate_points(count):
        for n in range(count):
            spread = rng.choice((1e-9, 1e-5, 1e-1))
            yield n, 0, 5 + rng.gauss(0, spread), rng.gauss(0, spread)

    sources = list(generate_points(200))
    targets = list(generate_points(1500))
    result_df = search(spark, sources, targets, LAT_LON_SPACE, within=0.01, k=k)
    assert_same_rows(
        result_df, find_nearest_brute_force(sources, targets, math.dist, 0.01, k)
    )


@pytest.mark.parametrize(("k", "stack"), [(1, 0), (3, 0), (2, 200)])
def test_zone_filter_restricts_candidate_targets(spark, k, stack):
    """Use enough blocks to trigger initial estimates, with zones that cross block boundaries.

    Each source can match targets in its own zone and up to ``sight`` zones to the west.
    """
    rng = random.Random(k)

    def generate_rows(count):
        cells = [(rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(count)]
        return [
            (n, (q + r) // 37, q, r)
            for n, (q, r) in enumerate(cells + [(5, 5)] * stack)
        ]

    targets = generate_rows(20 * SMALL_BLOCK_COUNT)
    sources = [(*row, rng.choice((0, 1, 99))) for row in generate_rows(150)]
    result_df = nearest(
        create_df(
            spark,
            "source bigint, zone bigint, q bigint, r bigint, sight bigint",
            sources,
        ),
        create_df(spark, "target bigint, zone bigint, q bigint, r bigint", targets),
        HEX_GRID_SPACE,
        key=["source"],
        ties=["target"],
        zones=ZoneFilter(
            ["zone"], "zone - _to_zone BETWEEN 0 AND sight", inputs=["sight"]
        ),
        k=k,
    )
    expected = []
    for source, zone, q, r, max_zone_offset in sources:
        candidates = [
            (target, 0, *cell)
            for target, target_zone, *cell in targets
            if 0 <= zone - target_zone <= max_zone_offset
        ]
        expected += find_nearest_brute_force(
            [(source, 0, q, r)], candidates, steps, None, k
        )
    assert_same_rows(result_df.select("source", "target", "distance", "rank"), expected)


def test_adjacent_dense_clusters_avoid_cross_join(spark):
    sources = [(n, 0, 300 + n % 50, n // 50) for n in range(2000)]
    targets = [(n, 0, n % 200, n // 200) for n in range(40_000)]
    assert (
        count_join_output_rows(search(spark, sources, targets, HEX_GRID_SPACE))
        < len(sources) * len(targets) / 100
    )


def test_colocated_targets_do_not_cause_join_explosion(spark):
    sources = [(n, 0, n % 30, n // 30) for n in range(900)]
    targets = [(n, 0, 100, 0) for n in range(5000)]
    result_df = search(spark, sources, targets, HEX_GRID_SPACE, k=2)
    assert count_join_output_rows(result_df) <= 3 * len(sources)
    assert_same_rows(
        result_df, find_nearest_brute_force(sources, targets[:2], steps, None, 2)
    )


def test_tolerance_bounds_distance_error_and_reduces_join_rows(spark):
    sources = [(n, 0, 2000 + n, -n) for n in range(100)] + [
        (n, 0, n - 10, 50) for n in range(100, 130)
    ]
    targets = [(n, 0, n % 100, n // 100) for n in range(10_000)]
    # Add sparse, distant targets so that there are enough blocks to trigger initial estimates.
    targets += [(-n, 0, -3000 - 8 * n, 0) for n in range(1, SMALL_BLOCK_COUNT)]
    approx_df = search(spark, sources, targets, HEX_GRID_SPACE, tolerance=0.25)
    exact_rows = find_nearest_brute_force(sources, targets, steps, None, 1)
    for (source, target, distance, _), (_, _, min_distance, _) in zip(
        to_sorted_rows(approx_df), exact_rows, strict=True
    ):
        assert (
            distance
            == steps(sources[source][2:], targets[target][2:])
            <= 1.25 * min_distance
        )
    assert count_join_output_rows(approx_df) < count_join_output_rows(
        search(spark, sources, targets, HEX_GRID_SPACE)
    )


def test_approx_nearest_city_is_safe_and_within_tolerance(spark, odd_dir):
    pairs = to_sorted_rows(
        run_sql(
            f"{BASE_CTES} SELECT p.id, c.id, {steps_sql('p', 'c')} FROM flooded p, safe c",
            odd_dir,
        )
    )
    actual = to_sorted_rows(approx_nearest_safe_city(spark, odd_dir))
    assert [place for place, _, _ in actual] == sorted({place for place, _, _ in pairs})
    assert set(actual) <= set(pairs)
    approx_distances = {place: distance for place, _, distance in actual}
    assert all(
        approx_distances[place] <= 1.25 * distance for place, _, distance in pairs
    )


@pytest.mark.parametrize(
    "options", [{"k": 0}, {"k": 2, "tolerance": 0.1}, {"within": 9, "tolerance": 0.1}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        search(spark, [], [], HEX_GRID_SPACE, **options)
