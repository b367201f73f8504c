"""Tests for streaming jobs across restarts, compactions and a crash between the sink write and checkpoint commit."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from highground.queries.exposure import flooded_places
from highground.queries.streams import stream_current_places
from highground.sources.readers import InputTables
from highground.sources.stored import StateMismatchError
from highground.streaming.catalogue import STREAMS
from highground.streaming.edits import CurrentPlacesStream, PopulationJumpStream
from highground.streaming.job import STATE_STORE_CONFIG
from highground.streaming.replay import NUM_REPLAY_SPLITS, replay
from tests.catalogue import REFERENCE_SQL
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import measured_work
from tests.worlds import World


@pytest.fixture
def tables(spark, odd_dir):
    return InputTables(spark, odd_dir)


@pytest.fixture
def after_crash(tables, tmp_path, monkeypatch):
    """Return a function that streams a table to a job as three files, crashes in the second batch, and resumes.

    Rows arrive out of order. If `with_duplicates` is true, every seventh row is included in all three files.
    """

    def crash_and_resume(name, table, with_duplicates=True):
        rows = pq.read_table(tables.path(table))
        input_dir = tmp_path / "inbox"
        job_dir = str(tmp_path / "job")
        input_dir.mkdir()
        for part in range(3):
            indices = [
                i
                for i in range(len(rows))
                if i % 3 == part or (with_duplicates and i % 7 == 0)
            ]
            pq.write_table(rows.take(indices), input_dir / f"{part}.parquet")

        job = STREAMS[name](tables, 10, job_dir)
        original_store = job.store

        def store_then_crash(batch, output):
            stored = original_store(batch, output)
            if batch == "stream-1":
                raise InterruptedError("made-up crash")
            return stored

        monkeypatch.setattr(job, "store", store_then_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.run(str(input_dir), files_per_batch=1)

        resumed_job = STREAMS[name](tables, 10, job_dir)
        resumed_job.run(str(input_dir), files_per_batch=1)
        return resumed_job

    return crash_and_resume


def test_points_are_counted_exactly_once_after_crash(spark, tables, after_crash):
    job = after_crash(
        "cell_lowest_elevation", "elevation_points", with_duplicates=False
    )
    assert_matches_sql(
        job.result(), REFERENCE_SQL["stream_cell_lowest_elevation"], tables.folder
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("flood_alerts", "elevation_points"),
        ("current_places", "element_changes"),
        ("flood_zone_edits", "element_changes"),
        ("population_jumps", "element_changes"),
    ],
)
def test_no_rows_are_lost_or_duplicated_after_crash(tables, after_crash, name, table):
    assert_matches_sql(
        after_crash(name, table).result(),
        REFERENCE_SQL[f"stream_{name}"],
        tables.folder,
    )


@pytest.mark.parametrize("layout", ["lone file", "flat folder", "partitioned folder"])
def test_replay_resumes_and_ingests_exactly_once_for_any_file_layout(
    tables, tmp_path, monkeypatch, layout
):
    table_path = tmp_path / "edit feed.parquet"
    if layout == "lone file":
        pq.write_table(pq.read_table(tables.path("element_changes")), table_path)
    else:
        partition_cols = (
            ["change_kind", "type"] if layout == "partitioned folder" else []
        )
        tables.changes.repartition(2 * NUM_REPLAY_SPLITS).write.partitionBy(
            partition_cols
        ).parquet(str(table_path))
    job = STREAMS["population_jumps"](tables, 10, f"{tmp_path}/job")
    batch_counts = []
    original_run = job.run

    def run_and_count_batches(*args, **kwargs):
        original_run(*args, **kwargs)
        batch_counts.append(
            sum(job.alerts.has(f"stream-{batch_id}") for batch_id in range(9))
        )

    monkeypatch.setattr(job, "run", run_and_count_batches)
    for _ in range(2):
        assert_matches_sql(
            replay(job, str(table_path), "published_at"),
            REFERENCE_SQL["stream_population_jumps"],
            tables.folder,
        )
    first_count, resumed_count, *rerun_counts = batch_counts
    assert (
        first_count == 1
        and resumed_count >= NUM_REPLAY_SPLITS
        and rerun_counts == [resumed_count, resumed_count]
    )
    assert (tmp_path / "job" / "deliveries").exists() == (layout == "lone file")


def test_query_resumes_from_existing_output_and_rejects_changed_input(spark, tmp_path):
    world, output = World(), str(tmp_path / "state")
    world.place(1, (0, 0), "First", 0)
    world.change(2, 1, (0, 0), {"place": "town", "population": "5"})
    for _ in range(2):
        assert stream_current_places(spark, world.write(tmp_path), output).count() == 2
    world.change(2, 2, None, None, "delete")
    with pytest.raises(StateMismatchError, match="has changed"):
        stream_current_places(spark, world.write(tmp_path), output)
    world.element(3, None, {})
    with pytest.raises(StateMismatchError, match="another snapshot"):
        stream_current_places(spark, world.write(tmp_path), output)


@pytest.mark.parametrize("job_type", [CurrentPlacesStream, PopulationJumpStream])
def test_small_batch_cost_does_not_scale_with_snapshot_size(spark, tmp_path, job_type):
    world, costs = World(), []
    for node in range(50):
        world.change(node, 2, (0, 0), {"place": "town", "population": "900"})
    (tmp_path / "inbox").mkdir()
    pq.write_table(world.table("element_changes"), tmp_path / "inbox" / "edits.parquet")
    for count in (30_000, 300_000):
        nodes_df = spark.range(count).selectExpr(
            "id",
            "'node' AS type",
            "map('population', '9') AS tags",
            "0D AS lat",
            "0D AS lon",
            "1L AS version",
        )
        job = job_type(nodes_df, f"{tmp_path}/{count}")
        with measured_work(spark, tmp_path / f"log-{count}") as metrics:
            job.run(f"{tmp_path}/inbox")
            assert job.result().count() == 50
        costs.append(metrics)
    assert (
        costs[1].rows_read < 30_000
        and costs[1].rows_shuffled < 2 * costs[0].rows_shuffled
    )


def test_window_counts_are_preserved_across_compactions(tables, tmp_path):
    tables.changes.repartition(4).write.parquet(f"{tmp_path}/inbox")
    job = STREAMS["flood_zone_edits"](tables, 10, f"{tmp_path}/job")
    job.windows.compact_after = 2
    job.run(f"{tmp_path}/inbox", files_per_batch=1)
    tables.changes.write.parquet(f"{tmp_path}/inbox/again")
    job.run(f"{tmp_path}/inbox")
    assert_matches_sql(
        job.result(), REFERENCE_SQL["stream_flood_zone_edits"], tables.folder
    )


def test_state_is_isolated_per_rise_in_shared_directory(spark, tables, tmp_path):
    tables.points.write.parquet(f"{tmp_path}/inbox")
    for rise in (60, 0):
        job = STREAMS["flood_alerts"](tables, rise, f"{tmp_path}/job")
        job.run(f"{tmp_path}/inbox")
        assert_same_rows(
            job.result().select("place_id"),
            flooded_places(spark, tables.folder, rise).select("place_id"),
        )


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, tables, tmp_path
):
    rows = pq.read_table(tables.path("element_changes"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = STREAMS["current_places"](tables, 10, f"{tmp_path}/job")
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(job.run, str(input_dir), every="200 milliseconds")
        deadline = time.monotonic() + 120
        for batch_id, part in enumerate((rows[:300], rows[300:])):
            pq.write_table(part, tmp_path / "arriving")
            (tmp_path / "arriving").rename(input_dir / f"{batch_id}.parquet")
            while not (
                job.places.has(f"stream-{batch_id}")
                or future.done()
                or time.monotonic() > deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert_matches_sql(
        job.result(), REFERENCE_SQL["stream_current_places"], tables.folder
    )


def test_each_request_is_answered_or_quarantined_exactly_once(tables, after_crash):
    job = after_crash("rise_request_answers", "rise_requests")
    assert_matches_sql(
        job.result(), REFERENCE_SQL["stream_rise_request_answers"], tables.folder
    )
    quarantined_df = job.quarantine.read()
    assert_same_rows(
        quarantined_df.drop("reason"),
        tables.requests.distinct().join(job.result(), "request_id", "left_anti"),
    )
    reasons = {row.reason for row in quarantined_df.collect()}
    assert reasons == {
        "missing",
        "not_integer",
        "padded",
        "out_of_range",
        "unknown_area",
    }
