"""Test batch job reads, input validation, output files and cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.orc
import pytest

from highground.functions.rise import InvalidRiseError
from highground.operators.staging import StagingScope
from highground.plans.evacuation import run_evacuation
from highground.plans.intake import PLACES_TABLE, validate_inputs
from highground.queries import elevation, elevation_sql, evacuation, exposure, mapping
from highground.sources.readers import InputTables
from highground.sources.schemas import SchemaMismatchError
from highground.sources.workspace import scratch_folder, get_shared_folder
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import get_executed_plan, measured_work
from tests.worlds import World


def list_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_invalid_rise_fails_before_reading_inputs(spark, tmp_path):
    with pytest.raises(InvalidRiseError):
        run_evacuation(spark, "no such map", "no such points", str(tmp_path), "8849")
    with pytest.raises(InvalidRiseError):
        evacuation.evacuation_plan(spark, "no such folder", rise=-1)


@pytest.mark.parametrize("rise", [8849, 2.5, "10 OR true"])
def test_reports_reject_invalid_rise(spark, odd_dir, rise):
    for query in (
        exposure.flooded_places,
        exposure.area_land_loss,
        elevation.flood_map_pyramid,
    ):
        with pytest.raises(InvalidRiseError):
            query(spark, odd_dir, rise)


def test_plan_is_globally_sorted_by_place_across_output_files(
    spark, settings, odd_dir, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    evacuation.evacuation_plan(spark, odd_dir, output=str(tmp_path))
    files = sorted((tmp_path / "plan").glob("*.orc"))
    places = [
        place
        for file in files
        for place in pyarrow.orc.read_table(file)["place"].to_pylist()
    ]
    assert len(files) > 1 and places == sorted(places)


def test_sweep_rerun_overwrites_only_requested_rise_partitions(spark, tmp_path):
    def write_inputs(city_elevation, city_name):
        world = World()
        world.place(1, (0, 0), "Low", 0)
        world.city(2, (1, 0), city_name, city_elevation)
        world.harbour(3, (9, 0))
        return world.write(tmp_path / city_name)

    output_dir = tmp_path / "plans"
    evacuation.evacuation_scenario_sweep(
        spark, write_inputs(90, "Old"), [1, 2, 50], str(output_dir)
    )
    original_files = list_files(output_dir / "rise=1")
    evacuation.evacuation_scenario_sweep(
        spark, write_inputs(30, "New"), [2, 50], str(output_dir)
    )
    assert list_files(output_dir / "rise=1") == original_files
    assert_same_rows(
        spark.read.orc(str(output_dir)),
        [("Low", 100, "Old", 1), ("Low", 100, "New", 2)],
    )


def test_area_export_preserves_elements_and_overwrites_previous_output(
    spark, settings, small_dir, odd_dir, tmp_path
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    mapping.area_extract_export(spark, small_dir, str(tmp_path))
    counts = mapping.area_extract_export(spark, odd_dir, str(tmp_path)).collect()
    partitions = {path.name for path in tmp_path.glob("area_id=*")}
    assert partitions == {f"area_id={row.area_id}" for row in counts if row.nodes}

    planet_df = spark.read.orc(f"{tmp_path}/area_id=1")
    elements_df = InputTables(spark, odd_dir).elements
    assert planet_df.dtypes == elements_df.dtypes
    comparison_exprs = ("* EXCEPT (tags)", "array_sort(map_entries(tags))")
    output_df, input_df = (
        df.selectExpr(*comparison_exprs) for df in (planet_df, elements_df)
    )
    assert output_df.exceptAll(input_df.distinct()).isEmpty()


def test_quarantine_preserves_all_points_and_reads_each_row_once(
    spark, odd_dir, tmp_path
):
    tables = InputTables(spark, odd_dir)
    with measured_work(spark, tmp_path / "log") as metrics:
        mapping.input_quarantine(spark, odd_dir, str(tmp_path)).collect()
    assert metrics.rows_read == tables.points.count() + tables.elements.count()
    points_dir = tmp_path / "elevation_points"
    clean_df, quarantined_df = (
        spark.read.parquet(f"{points_dir}/screened={status}")
        for status in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.unionByName(quarantined_df).drop("verdict"), tables.points
    )
    verdicts_df = (
        spark.read.parquet(f"{tmp_path}/map_elements/screened=quarantine")
        .select("type", "verdict")
        .distinct()
    )
    assert_same_rows(verdicts_df, [("node", "no_position"), ("node", "bad_population")])


def test_schema_mismatch_fails_before_any_write(spark, odd_dir, tmp_path):
    tables = InputTables(spark, odd_dir)
    invalid_points_df = tables.points.selectExpr(
        "lat", "CAST(elevation AS STRING) AS elevation"
    )
    with pytest.raises(
        SchemaMismatchError, match="lon is missing; elevation is string"
    ):
        validate_inputs(tables.elements, invalid_points_df, str(tmp_path))
    assert not list_files(tmp_path)


def test_bucketed_tables_are_overwritten_cached_and_joined_without_shuffle(
    spark, small_dir, odd_dir
):
    elevation.bucketed_place_elevation(spark, small_dir, buckets=5).collect()
    result_df = elevation.bucketed_place_elevation(spark, odd_dir, buckets=3)
    assert spark.catalog.isCached(PLACES_TABLE)
    assert "Exchange" not in get_executed_plan(result_df)
    assert_matches_sql(result_df, elevation_sql.BUCKETED_PLACE_ELEVATION, odd_dir)


def test_scratch_folder_is_created_in_shared_folder_and_removed_on_error(spark):
    with pytest.raises(KeyError), scratch_folder(spark, "test") as folder:
        assert Path(folder).is_dir() and folder.startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise KeyError
    assert not Path(folder).exists()


def test_staging_scope_keeps_only_latest_table_and_cleans_up_on_exit(spark):
    def list_staged_tables():
        return list(Path(get_shared_folder(spark)).glob("*/counter-*"))

    with StagingScope() as staging:
        df = spark.range(1)
        for _ in range(3):
            df = staging.stage("counter", df.selectExpr("id + 1 AS id"))
            assert len(list_staged_tables()) == 1
        assert df.first().id == 3
    assert not list_staged_tables()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
