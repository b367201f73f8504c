"""Tests for stored tables with duplicate, out-of-order and interrupted batches."""

import re

import pytest

from highground.functions import hexgrid
from highground.plans.upkeep import AssignmentStore, ElevationStore, MapStore
from highground.queries import upkeep_sql
from highground.queries.terms_sql import (
    EDITED_PLACES_CTES,
    BASE_CTES,
    closest_cities_sql,
)
from highground.queries.upkeep import (
    cell_elevation_upsert,
    map_snapshot_merge,
    plan_refresh_after_edits,
)
from highground.sources.batches import compute_fingerprint, quarterly_batches
from highground.sources.readers import InputTables
from highground.sources.stored import (
    KeyedTable,
    StateMismatchError,
    build_range_predicate,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.plans import measured_work
from tests.worlds import World, create_df

SCHEMA = "id bigint, version bigint, deleted boolean"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        keys=["id"],
        precedence=["version DESC"],
        compact_after=2,
    )


def test_upsert_is_idempotent_per_batch_name(spark, table):
    assert table.read().isEmpty()
    assert table.upsert(
        "first", create_df(spark, SCHEMA, [(1, 1, False), (1, 1, False)])
    )
    assert not table.upsert("first", create_df(spark, SCHEMA, [(2, 1, False)]))
    assert_same_rows(table.read(), [(1, 1)])


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, table, tmp_path):
    table.upsert("first", create_df(spark, SCHEMA, [(1, 1, False)]))
    df = create_df(spark, SCHEMA, [(1, 9, False)])
    writer_without_marker = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{tmp_path}/commit=1/batch=second")
    assert_same_rows(table.read(), [(1, 1)])
    assert table.upsert("second", create_df(spark, SCHEMA, [(1, 2, False)]))
    assert_same_rows(table.read(), [(1, 2)])


def test_compaction_preserves_tombstones_and_batch_history(spark, table):
    for batch_id, row in enumerate([(1, 1, False), (1, 3, True), (2, 1, False)]):
        table.upsert(str(batch_id), create_df(spark, SCHEMA, [row]))
    assert all("batch=compacted" in file for file in table.read().inputFiles())
    assert not table.upsert("0", create_df(spark, SCHEMA, [(3, 1, False)]))
    table.upsert("late", create_df(spark, SCHEMA, [(1, 2, False)]))
    assert_same_rows(table.read(), [(2, 1)])


def test_upsert_after_compaction_applies_changes_and_preserves_other_rows(spark, table):
    table.upsert(
        "first", create_df(spark, SCHEMA, [(1, 1, False), (2, 1, False), (3, 1, False)])
    )
    table.compact()
    table.upsert(
        "second",
        create_df(
            spark, SCHEMA, [(2, 2, False), (3, 2, True), (4, 1, False), (4, 1, False)]
        ),
    )
    for _ in range(2):
        assert_same_rows(table.read(), [(1, 1), (2, 2), (4, 1)])
        table.compact()


@pytest.mark.parametrize("name", ["compacted", "../elsewhere", ""])
def test_upsert_rejects_reserved_or_invalid_batch_names(spark, table, name):
    with pytest.raises(ValueError):
        table.upsert(name, create_df(spark, SCHEMA, []))


def test_quarterly_batches_split_at_utc_midnight(spark, tmp_path):
    world = World()
    for day in (-1e-9, 0, 91 - 1e-9, 91, 366):
        world.point((0, 0), 1, day=day)
    with quarterly_batches(
        InputTables(spark, world.write(tmp_path)).points, "delivered_at"
    ) as batches:
        counts = [(name[:7], batch_df.count()) for name, batch_df in batches]
    assert counts == [("2023-Q4", 1), ("2024-Q1", 2), ("2024-Q2", 1), ("2025-Q1", 1)]


def test_fingerprint_depends_on_values_and_duplicates_but_not_row_order(spark):
    def fingerprint_rows(*rows):
        return compute_fingerprint(create_df(spark, "a bigint, b bigint", rows))

    assert fingerprint_rows((1, 2), (3, 4)) == fingerprint_rows((3, 4), (1, 2))
    datasets = [[], [(1, 2)], [(1, 2)] * 2, [(3, 4)] * 2, [(1, None)], [(None, 1)]]
    assert len({fingerprint_rows(*rows) for rows in datasets}) == len(datasets)


def test_range_predicate_handles_bigint_min_and_max(spark):
    df = create_df(spark, "id bigint", [(-(2**63),), (-5,), (7,), (2**63 - 1,)])
    predicate = build_range_predicate(df.selectExpr("id AS first", "id AS last"), "id")
    assert_same_rows(df.union(spark.range(8, 99)).filter(predicate), df)


def test_range_predicate_codegen_stays_under_jit_method_size_limit(
    spark, settings, capsys
):
    """HotSpot does not JIT-compile methods over 8000 bytes, which makes the scan many times slower."""
    settings({"spark.sql.adaptive.enabled": "false"})
    ranges_df = spark.range(1000).selectExpr(
        "id * 100 AS first", "id * 100 + 63 AS last"
    )
    spark.range(100_000).selectExpr("nullif(id, 5) AS cell").filter(
        build_range_predicate(ranges_df, "cell")
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_range_predicate_excludes_wide_gaps_and_covers_overlapping_ranges(spark):
    ranges = [(0, 350), *((first, first + 2) for first in range(100, 2000, 100))]
    predicate = build_range_predicate(
        create_df(spark, "first bigint, last bigint", ranges), "id"
    )
    expected = {(value,) for first, last in ranges for value in range(first, last + 1)}
    assert_same_rows(spark.range(-50, 2050).filter(predicate), expected)


def test_elevation_upsert_applies_same_size_batch_and_skips_identical_batch(
    spark, tmp_path
):
    def run_upsert(day, elevation):
        world = World()
        world.point((0, 0), elevation, day=day)
        cells_df = cell_elevation_upsert(
            spark, world.write(tmp_path / str(day)), output=str(tmp_path / "stored")
        )
        return cells_df.first().lowest_elevation, set((tmp_path / "stored").rglob("*"))

    first = run_upsert(1, 40)
    second = run_upsert(2, 5)
    rerun = run_upsert(2, 5)
    assert (first[0], second[0]) == (40, 5) and rerun == second


def test_map_merge_applies_same_size_feed_and_rejects_different_snapshot(
    spark, tmp_path
):
    def run_merge(snapshot_name, edited_id):
        world = World()
        world.element(1, (0, 0), {"name": snapshot_name})
        world.change(edited_id, 1, (0, 0), {})
        return map_snapshot_merge(
            spark, world.write(tmp_path / f"{edited_id}"), str(tmp_path / "stored")
        )

    run_merge("Old", 2)
    assert_same_rows(run_merge("Old", 3).select("element_id"), [(1,), (2,), (3,)])
    with pytest.raises(StateMismatchError, match="another snapshot"):
        run_merge("New", 4)


def test_small_upsert_cost_does_not_scale_with_history_size(spark, tmp_path):
    def create_readings(count):
        return spark.range(count, numPartitions=2).selectExpr(
            "id % 100 / 200 AS lat",
            "id DIV 100 / 200 AS lon",
            "7 AS elevation",
            "timestamp(id) AS delivered_at",
        )

    costs = []
    for count in (50_000, 500_000):
        store = ElevationStore(spark, f"{tmp_path}/{count}")
        store.upsert("history", create_readings(count))
        with measured_work(spark, tmp_path / f"log-{count}") as metrics:
            store.upsert("small", create_readings(100))
        costs.append(metrics)
    assert (
        costs[1].rows_read < 2 * costs[0].rows_read
        and costs[1].rows_shuffled < 2 * costs[0].rows_shuffled
    )


def test_quarter_with_new_rows_is_reapplied_and_can_increase_cell_elevation(
    spark, tmp_path
):
    world = World()
    for day, elevation in ((1, 5), (2, 40)):
        world.point((0, 0), elevation, day=day)
        cells_df = cell_elevation_upsert(
            spark, world.write(tmp_path / str(day)), output=str(tmp_path / "stored")
        )
        assert_same_rows(
            cells_df.select("lowest_elevation", "positions"), [(elevation, 1)]
        )


def test_map_merge_is_independent_of_batch_order(spark, odd_dir, tmp_path):
    tables = InputTables(spark, odd_dir)
    store = MapStore(spark, str(tmp_path))
    with quarterly_batches(tables.changes, "published_at") as batches:
        for name, changes_df in [*batches[::-1], batches[1], ("again", batches[0][1])]:
            store.merge(name, changes_df)
    store.load_snapshot(tables.elements)
    assert store.read().dtypes == tables.elements.dtypes
    expected = run_sql(upkeep_sql.MAP_SNAPSHOT_MERGE, odd_dir).select(
        ["element_type", "element_id", "version", "name"]
    )
    assert_same_rows(
        store.read().selectExpr("type", "id", "version", "tags['name']"), expected
    )


def test_elevation_store_handles_out_of_order_batches_and_crash_between_table_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_upsert(batch, rows):
        raise InterruptedError

    failing_store = ElevationStore(spark, str(tmp_path))
    store = ElevationStore(spark, str(tmp_path))
    monkeypatch.setattr(failing_store.cells, "upsert", fail_upsert)
    with quarterly_batches(
        InputTables(spark, odd_dir).points, "delivered_at"
    ) as batches:
        with pytest.raises(InterruptedError):
            failing_store.upsert(*batches[2])
        for batch in [*batches[::-1], batches[-1]]:
            store.upsert(*batch)
    cells_df = store.read().selectExpr(
        *hexgrid.axial_coordinates("cell"), "* EXCEPT (cell)"
    )
    assert_matches_sql(cells_df, upkeep_sql.CELL_ELEVATION_UPSERT, odd_dir)


def test_incremental_assignment_refresh_matches_full_recompute(
    spark, odd_dir, tmp_path
):
    plan_refresh_after_edits(spark, odd_dir, output=str(tmp_path))
    expected_sql = f"{BASE_CTES}, {EDITED_PLACES_CTES} SELECT place_id, people, city_id FROM ({closest_cities_sql('edited_places')})"
    assert_matches_sql(
        AssignmentStore(spark, str(tmp_path), 10).read(), expected_sql, odd_dir
    )


def test_assignments_track_feed_changes_and_are_isolated_per_rise(spark, tmp_path):
    output = tmp_path / "stored"

    def run_refresh(population, rise=10):
        world = World()
        world.place(1, (0, 0), "Low", 0)
        world.place(2, (1, 0), "Higher", 30)
        world.change(1, 2, (0, 0), {"place": "village", "population": population})
        changes_df = plan_refresh_after_edits(
            spark, world.write(tmp_path / population), rise, str(output)
        )
        assert_same_rows(changes_df, [(1, "changed", 100, int(population), None, None)])
        return AssignmentStore(spark, str(output), rise).read()

    for population in ("7", "8", "7"):
        assert_same_rows(run_refresh(population), [(1, int(population), None)])
    files_before = set(output.rglob("*"))
    run_refresh("7")
    assert set(output.rglob("*")) == files_before
    assert_same_rows(run_refresh("7", rise=50), [(1, 7, None), (2, 100, None)])
