"""Tests for the query plan and operator properties needed to scale to large, skewed inputs."""

import re

import pytest

from highground.operators.cell_sets import build_cell_set, filter_by_cell_set
from highground.operators.duplicates import PACK_SIZE
from highground.operators.elements import places
from highground.operators.flooding import with_cell_floors
from highground.operators.grids import FLAT_GRID
from highground.operators.ranking import with_running_total
from highground.operators.roads import SEGMENTS_PER_CHUNK, build_road_segments
from highground.operators.sphere_grid import SphereGrid
from highground.operators.staging import (
    BROADCAST_LIMIT_KEY,
    prepare_lookup,
    stage,
    stage_as_table,
)
from highground.queries import (
    elevation,
    elevation_sql,
    evacuation,
    exposure,
    exposure_sql,
    mapping,
    mapping_sql,
)
from highground.sources.readers import InputTables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import get_executed_plan
from tests.worlds import World

SMALL_DATA_SKEW_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_cell_lowest_elevation_prunes_columns_and_shuffles_once(spark, small_dir):
    plan = get_executed_plan(elevation.cell_lowest_elevation(spark, small_dir))
    assert "ReadSchema: struct<lat:double,lon:double,elevation:int>" in plan
    assert "partial_min" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("grid", [FLAT_GRID, SphereGrid()], ids=["flat", "sphere"])
def test_cell_floor_codegen_stays_under_jit_method_size_limit(
    spark, settings, small_dir, capsys, grid, ansi
):
    """HotSpot does not JIT-compile methods over 8000 bytes, which makes the scan many times slower."""
    settings({"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": ansi})
    tables = InputTables(spark, small_dir)
    with_cell_floors(places(tables.elements), tables.points, grid).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_filters_are_pushed_down_to_scans(spark, settings, small_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "EqualTo(type,node)" in get_executed_plan(
        mapping.populated_places(spark, small_dir)
    )
    assert "LessThanOrEqual(elevation,10)" in get_executed_plan(
        exposure.flooded_places(spark, small_dir)
    )


def test_destination_search_uses_only_equi_joins_and_no_python_udfs(spark, small_dir):
    plan = get_executed_plan(evacuation.total_evacuees(spark, small_dir))
    assert "HashJoin" in plan
    assert not any(
        operator in plan
        for operator in ("NestedLoop", "Cartesian", "Python", "InArrow")
    )


def test_lowest_point_per_cell_applies_group_limit_before_shuffle(spark, small_dir):
    _, before_shuffle = get_executed_plan(
        elevation.lowest_point_per_cell(spark, small_dir)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, settings):
    settings(
        {BROADCAST_LIMIT_KEY: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for length, expect_broadcast in ((1, True), (500, False)):
        lookup_df = prepare_lookup(
            spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
        )
        assert (
            "BroadcastHashJoin"
            in get_executed_plan(spark.range(100).join(lookup_df, "id"))
        ) == expect_broadcast


@pytest.mark.usefixtures("without_broadcasts")
def test_cell_floor_join_splits_skewed_cell_without_broadcast(spark, settings):
    settings(SMALL_DATA_SKEW_CONFIG)
    nodes_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS node_id", "IF(id % 3 = 0, 0D, id / 1000) AS lat", "0.001D AS lon"
    )
    plan = get_executed_plan(
        with_cell_floors(nodes_df, nodes_df.selectExpr("lat", "lon", "5 AS elevation"))
    )
    assert "skew=true" in plan


@pytest.mark.usefixtures("without_broadcasts")
def test_road_join_splits_skewed_node_without_materializing_nodes(
    spark, settings, empty_dir
):
    settings(
        {
            **SMALL_DATA_SKEW_CONFIG,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    elements_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id",
        "IF(id % 2 = 0, 'node', 'way') AS type",
        "map('highway', 'path') AS tags",
        "id / 1000 AS lat",
        "0D AS lon",
        "array(struct(0L AS ref), struct(id - 1 AS ref)) AS nds",
    )
    plan = get_executed_plan(
        build_road_segments(elements_df, InputTables(spark, empty_dir).points, 10)
    )
    assert "skew=true" in plan and "ExistingRDD[node_id" not in plan


def test_cell_set_filter_is_exact_for_negative_and_positive_ids(spark):
    cells_df = spark.range(-300, 300).selectExpr("id AS cell")
    members_df = cells_df.filter(
        "pmod(hash(cell), 3) = 0 OR cell IN (-65, -64, -1, 0, 63, 64)"
    )
    assert_same_rows(
        filter_by_cell_set(cells_df, build_cell_set(members_df)), members_df
    )


def test_partitioned_running_total_matches_single_window(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 2 AS team", "id % 7 AS part", "id % 13 AS amount"
    )
    expected_df = df.selectExpr(
        "id", "sum(amount) OVER (PARTITION BY team ORDER BY part, id) - amount"
    )
    actual_df = with_running_total(df, ["team"], ["part"], ["id"], "amount")
    assert_same_rows(actual_df.select("id", "before"), expected_df)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset: one cell with hundreds of same-name places, thousands of samples and a very long road."""
    world, num_duplicates = World(), 2 * PACK_SIZE
    for n in range(num_duplicates):
        world.place(n, (n * 0.6180339 % 0.7, n * 0.4142135 % 0.3), "Import", None)
    world.place(num_duplicates, (3, 0), "import", 40)
    for n in range(3000):
        world.point((n * 0.7548776 % 1.5 - 0.75, n * 0.5698402 % 1 - 0.5), 5 + n % 97)
    world.element(
        1,
        None,
        {"highway": "path"},
        "way",
        [n * 7 % (num_duplicates + 2) for n in range(2 * SEGMENTS_PER_CHUNK + 2)],
    )
    return world.write(tmp_path_factory.mktemp("crowded"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (mapping.duplicate_place_nodes, mapping_sql.DUPLICATE_PLACE_NODES),
        (elevation.place_own_elevation, elevation_sql.PLACE_OWN_ELEVATION),
        (exposure.flooded_roads, exposure_sql.FLOODED_ROADS),
    ],
    ids=["twins", "own elevation", "roads"],
)
def test_splitting_skewed_groups_preserves_results(spark, crowded_dir, query, sql):
    assert_matches_sql(query(spark, crowded_dir), sql, crowded_dir)


@pytest.mark.parametrize("staging", [stage, stage_as_table])
def test_staging_splits_skewed_join_key_by_default(
    spark, settings, without_broadcasts, staging
):
    force_skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({force_skew_join_key: "false", **SMALL_DATA_SKEW_CONFIG})
    skewed_df = spark.range(0, 100_000, 1, 16).selectExpr(
        "id", "IF(id % 10 > 0, 0, id) AS key"
    )
    joined_df = skewed_df.join(prepare_lookup(spark.range(1000).toDF("key")), "key")
    # The aggregate can reuse the join's partitioning, which by default stops AQE from splitting skewed partitions.
    per_task_df = (
        joined_df.selectExpr("*", "1 AS n", "spark_partition_id() AS task")
        .groupBy("key", "task")
        .sum("n", "id")
    )
    assert (
        max(row["sum(n)"] for row in staging(per_task_df.select("*")).collect())
        > 90_000
    )
    spark.conf.unset(force_skew_join_key)
    assert (
        max(row["sum(n)"] for row in staging(per_task_df.select("*")).collect())
        < 30_000
    )
