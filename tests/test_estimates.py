"""Test sketches and samples against exact counts, and evaluate models on holdout data."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from highground.models.elevation_gaps import predict_elevations
from highground.models.settlements import classify_settlements, estimate_populations
from highground.operators.sampling import sample_per_group
from highground.operators.sketches import find_frequent_names
from highground.queries import estimates
from highground.queries.terms_sql import LAND_CONDITION, PEOPLE_EXPR, BASE_CTES, inside
from highground.sources.readers import InputTables
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.worlds import World


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_land_elevations(data_dir):
    elevations = defaultdict(list)
    for tile, elevation in to_sorted_rows(
        run_sql(
            f"SELECT tile, elevation FROM elevation_points WHERE {LAND_CONDITION}",
            data_dir,
        )
    ):
        elevations[tile].append(elevation)
    return elevations


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    elevations = load_land_elevations(data_dir)
    rows = estimates.approx_tile_elevation_quantiles(spark, data_dir).collect()
    assert {row.tile: row.points for row in rows} == {
        tile: len(values) for tile, values in elevations.items()
    }
    for tile, n_points, *quantiles in rows:
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            assert value in elevations[tile]
            assert (
                sum(elevation < value for elevation in elevations[tile])
                <= (probability + 0.01) * n_points + 1
            )
            assert (
                sum(elevation <= value for elevation in elevations[tile])
                >= (probability - 0.01) * n_points - 1
            )


def test_approx_cell_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""{BASE_CTES}
        SELECT area_id, count(DISTINCT (q, r)), count(DISTINCT (q, r)) FILTER (elevation <= 10)
        FROM map_areas a JOIN points p ON {inside("p", "a")} WHERE {LAND_CONDITION} GROUP BY area_id"""
    actual = to_sorted_rows(estimates.approx_flooded_cell_counts(spark, data_dir))
    for (area, *counts), (expected_area, *expected_counts) in zip(
        actual, to_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert area == expected_area and counts == pytest.approx(
            expected_counts, rel=0.05
        )


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 300 = 1 THEN 'Common'
              WHEN id % 1500 IN (2, 5, 8) THEN 'On the line'
              WHEN id % 1200 = 4 THEN 'Rare' ELSE CAST(id AS STRING) END"""
    nodes_df = spark.range(120_000).selectExpr(
        "'node' AS type", f"map('place', 'farm', 'name', {name_expr}) AS tags"
    )
    actual = dict(find_frequent_names(nodes_df).collect())
    assert actual == pytest.approx(
        {"": 40_000, "Common": 400, "On the line": 240}, abs=120
    )


def test_frequent_names_count_only_nodes_including_duplicate_and_unlocated_ones(
    spark, odd_dir
):
    base_sql = "SELECT tags['name'] AS name, count(*) FROM map_elements WHERE type = 'node' AND tags['place'] IS NOT NULL"
    counts = dict(
        to_sorted_rows(
            run_sql(f"{base_sql} AND name IS NOT NULL GROUP BY name", odd_dir)
        )
    )
    assert sum(counts.values()) <= 500
    assert dict(estimates.approx_common_place_names(spark, odd_dir).collect()) == counts


def test_sample_is_stratified_by_tile_and_written(spark, data_dir, tmp_path):
    elevations = load_land_elevations(data_dir)
    rows = estimates.sampled_flooded_share(
        spark, data_dir, output=str(tmp_path / "sample")
    ).collect()
    assert {row.tile for row in rows} == elevations.keys()
    for tile, n_points, sample_size, share in rows:
        assert (n_points, sample_size) == (
            len(elevations[tile]),
            min(len(elevations[tile]), 500),
        )
        expected_share = (
            sum(elevation <= 10 for elevation in elevations[tile]) / n_points
        )
        assert share == pytest.approx(
            expected_share, abs=0.06 if n_points > 500 else 1e-12
        )
    written_df = spark.read.parquet(str(tmp_path / "sample"))
    assert written_df.count() == sum(row.sample_size for row in rows)
    assert written_df.exceptAll(InputTables(spark, data_dir).points).isEmpty()


def test_duplicate_rows_are_sampled_proportionally_regardless_of_partitioning(spark):
    df = spark.range(90_000).selectExpr(
        "'all' AS tile", "IF(id % 3 = 0, NULL, id) AS value"
    )
    sample = to_sorted_rows(sample_per_group(df, "tile", 300))
    assert len(sample) == 300 and sum(value is None for _, value, _ in sample) == 100
    assert to_sorted_rows(sample_per_group(df.repartition(5), "tile", 300)) == sample
    assert to_sorted_rows(sample_per_group(df, "tile", 300, seed=1)) != sample


def test_sample_is_unchanged_without_broadcast_joins(spark, request):
    df = spark.range(20_000).selectExpr("id % 3 AS tile", "id DIV 6 AS value")
    sample = to_sorted_rows(sample_per_group(df, "tile", 40))
    request.getfixturevalue("without_broadcasts")
    assert (
        len(sample) == 120
        and to_sorted_rows(sample_per_group(df, "tile", 40)) == sample
    )


def test_sampling_is_uniform_within_group(spark):
    df = spark.range(50_000).selectExpr(
        "id DIV 10 AS tile", "least(id % 10, 7) AS value"
    )
    sample_counts = dict(
        sample_per_group(df, "tile", 3).groupBy("value").count().collect()
    )
    assert sample_counts == pytest.approx(
        {value: 1500 * (3 if value == 7 else 1) for value in range(8)}, rel=0.08
    )


def with_holdout_tag(elements_df, key, value):
    """Overwrite tag ``key`` with ``value`` on the holdout map elements that already have that tag."""
    tags_expr = f"transform_values(tags, (key, value) -> IF(id % 5 = 0 AND key = '{key}', '{value}', value))"
    return elements_df.selectExpr("* EXCEPT (tags)", f"{tags_expr} AS tags")


def test_population_model_beats_median_baseline_without_label_leakage(
    spark, medium_dir
):
    rows = estimates.population_estimate(spark, medium_dir).collect()
    median = statistics.median(row.people for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    error = sum(abs(math.log(row.estimated_people / row.people)) for row in test_rows)
    assert len(test_rows) >= 100 and error <= 0.6 * sum(
        abs(math.log(median / row.people)) for row in test_rows
    )

    masked_df = estimate_populations(
        with_holdout_tag(InputTables(spark, medium_dir).elements, "population", "1")
    )
    assert_same_rows(
        masked_df.select("node_id", "estimated_people"),
        [(row.node_id, row.estimated_people) for row in rows],
    )


def test_edge_case_settlements_get_finite_population_estimates(spark, odd_dir):
    result_df = estimates.population_estimate(spark, odd_dir)
    expected_sql = f"""{BASE_CTES}
        SELECT id, {PEOPLE_EXPR} AS people, if(people > 0, if(id % 5 = 0, 'test', 'train'), 'unknown')
        FROM nodes WHERE tags['place'] IN ('city', 'town', 'village', 'hamlet')"""
    assert_same_rows(
        result_df.select("node_id", "people", "split"), run_sql(expected_sql, odd_dir)
    )
    assert all(0 < row.estimated_people < math.inf for row in result_df.collect())


def test_classifier_beats_majority_class_baseline_without_label_leakage(
    spark, medium_dir
):
    rows = estimates.place_kind_classifier(spark, medium_dir).collect()
    majority_class = statistics.mode(row.kind for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    n_errors = sum(row.predicted_kind != row.kind for row in test_rows)
    assert len(test_rows) >= 100 and n_errors <= 0.6 * sum(
        row.kind != majority_class for row in test_rows
    )

    masked_df = classify_settlements(
        with_holdout_tag(InputTables(spark, medium_dir).elements, "place", "city")
    )
    assert_same_rows(
        masked_df.select("node_id", "predicted_kind"),
        [(row.node_id, row.predicted_kind) for row in rows],
    )


def test_populated_edge_case_settlements_get_valid_class(spark, odd_dir):
    result_df = estimates.place_kind_classifier(spark, odd_dir)
    kinds = ("city", "town", "village", "hamlet")
    expected_sql = f"""{BASE_CTES}
        SELECT id, tags['place'] AS kind, if(kind IN {kinds}, if(id % 5 = 0, 'test', 'train'), 'unknown')
        FROM nodes WHERE kind IS NOT NULL AND {PEOPLE_EXPR} > 0"""
    assert_same_rows(result_df.drop("predicted_kind"), run_sql(expected_sql, odd_dir))
    assert {row.predicted_kind for row in result_df.collect()} <= set(kinds)


def test_elevation_model_beats_median_baseline(spark, medium_dir):
    rows = estimates.elevation_gap_model(spark, medium_dir).collect()
    median = statistics.median(row.measured for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    error = sum(abs(row.predicted - row.measured) for row in test_rows)
    assert len(test_rows) >= 100 and error <= 0.3 * sum(
        abs(median - row.measured) for row in test_rows
    )


def test_elevation_model_measurements_splits_and_predictions_on_edge_cases(
    spark, odd_dir
):
    result_df = estimates.elevation_gap_model(spark, odd_dir)
    expected_sql = f"""{BASE_CTES}
        SELECT q, r, avg(nullif(elevation, -9999)) AS measured,
               CASE WHEN measured IS NULL THEN 'unknown' WHEN (q + 3 * r) % 10 = 0 THEN 'test' ELSE 'train' END
        FROM points GROUP BY q, r"""
    assert_same_rows(
        result_df.select("cell_q", "cell_r", "measured", "split"),
        run_sql(expected_sql, odd_dir),
    )
    for row in result_df.collect():
        assert (
            row.predicted is None
            if row.split == "train"
            else math.isfinite(row.predicted)
        )


def test_holdout_cells_do_not_leak_and_remote_cells_use_nearest_elevation(
    spark, tmp_path
):
    predictions = []
    for holdout_elevation in (0, 5000):
        world = World()
        for q in range(12):
            for r in range(12):
                world.point(
                    (q, r),
                    holdout_elevation if (q + 3 * r) % 10 == 0 else 10 * q + r * r,
                )
        world.point((500, 500), None)
        cells = predict_elevations(
            InputTables(spark, world.write(tmp_path / str(holdout_elevation))).points
        ).collect()
        assert Counter(cell.split for cell in cells) == {
            "train": 129,
            "test": 15,
            "unknown": 1,
        }
        predictions.append(
            [(cell.cell_q, cell.cell_r, cell.predicted) for cell in cells]
        )
    assert_same_rows(*predictions)
    assert (500, 500, 231) in predictions[0]
