"""End-to-end tests for the ``plan``, ``query`` and ``stream`` CLI commands."""

import inspect
import shutil

import pytest

from highground import cli
from highground.queries import evacuation_sql, streams_sql
from highground.queries.catalogue import QUERIES
from highground.queries.terms_sql import BASE_CTES
from highground.sources.readers import InputTables
from highground.streaming.catalogue import STREAMS
from tests.compare import assert_matches_sql, to_sorted_rows, run_sql
from tests.worlds import World


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def orc_dir(spark, small_dir, tmp_path_factory):
    """Create a data directory containing only the elevation points (Parquet) and map elements (ORC)."""
    data_dir = tmp_path_factory.mktemp("orc")
    tables = InputTables(spark, small_dir)
    tables.elements.write.orc(f"{data_dir}/map_elements.orc")
    tables.points.write.parquet(f"{data_dir}/elevation_points.parquet")
    return data_dir


def test_plan_writes_both_outputs_and_prints_total(
    run, spark, small_dir, orc_dir, tmp_path, capsys
):
    input_args = [
        "--map",
        orc_dir / "map_elements.orc",
        "--elevation",
        orc_dir / "elevation_points.parquet",
    ]
    assert run("plan", 10, *input_args, "--output", tmp_path) == 0

    [(total,)] = to_sorted_rows(run_sql(evacuation_sql.TOTAL_EVACUEES, small_dir))
    assert f"total evacuees: {total}" in capsys.readouterr().out
    plan_df, population_df = (
        spark.read.orc(f"{tmp_path}/{subdir}") for subdir in ("plan", "population")
    )
    assert_matches_sql(plan_df, evacuation_sql.EVACUATION_PLAN, small_dir)
    assert_matches_sql(
        population_df, evacuation_sql.DESTINATION_POPULATION_CHANGE, small_dir
    )


def test_plan_prints_null_when_no_population_is_parseable(run, tmp_path, capsys):
    world = World()
    world.place(1, (0, 0), "Low", 0, population="many")
    world.city(2, (1, 0), "High")
    data_dir = world.write(tmp_path)
    input_args = [
        "--map",
        f"{data_dir}/map_elements.parquet",
        "--elevation",
        f"{data_dir}/elevation_points.parquet",
    ]
    assert (
        run(
            "plan",
            10,
            *input_args,
            "--map-format",
            "parquet",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert "total evacuees: null" in capsys.readouterr().out


def test_query_rejects_date_before_snapshot(run, small_dir, capsys):
    assert (
        run(
            "query", "evacuation_plan_as_of", "--data", small_dir, "--day", "1990-01-01"
        )
        == cli.REFUSED
    )
    assert "as of 1990-01-01" in capsys.readouterr().err


@pytest.mark.parametrize("arguments", [["8849"], ["-1"], [" 5"], ["ten", "--strict"]])
def test_plan_rejects_invalid_rise_without_starting_spark(
    arguments, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    path_args = ["--map", "none", "--elevation", "none", "--output", str(tmp_path)]
    assert cli.main(["plan", *arguments, *path_args]) == cli.REFUSED
    assert "refused" in capsys.readouterr().err and not any(tmp_path.iterdir())


def test_plan_rejects_map_with_invalid_schema(run, orc_dir, tmp_path, capsys):
    points_path = orc_dir / "elevation_points.parquet"
    input_args = [
        "--map",
        points_path,
        "--map-format",
        "parquet",
        "--elevation",
        points_path,
    ]
    assert run("plan", 10, *input_args, "--output", tmp_path) == cli.REFUSED
    assert "tags is missing" in capsys.readouterr().err and not any(tmp_path.iterdir())


def test_query_applies_options_and_saves_result(
    run, spark, small_dir, orc_dir, tmp_path
):
    assert (
        run(
            "query",
            "flooded_places",
            "--data",
            orc_dir,
            "--rise",
            40,
            "--save",
            tmp_path / "result",
        )
        == 0
    )
    expected_sql = f"""{BASE_CTES}
        SELECT id AS place_id, name, people AS num_evacuees, cell_floor FROM places WHERE cell_floor <= 40"""
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), expected_sql, small_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_help_documents_output_columns_and_all_parameters(name, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", name, "--help"])
    help_text = capsys.readouterr().out
    _, _, *parameters = inspect.signature(QUERIES[name]).parameters
    assert "Returns:" in help_text and all(
        f"--{parameter} " in help_text for parameter in parameters
    )


def test_stream_rerun_ingests_only_new_files(run, spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    input_dir.mkdir()
    shutil.copy(f"{odd_dir}/elevation_points.parquet", input_dir)
    for _ in range(2):
        assert (
            run(
                "stream",
                "cell_lowest_elevation",
                "--data",
                odd_dir,
                "--inbox",
                input_dir,
                "--state",
                state_dir,
            )
            == 0
        )
    job = STREAMS["cell_lowest_elevation"](InputTables(spark, odd_dir), 10, state_dir)
    assert_matches_sql(job.result(), streams_sql.STREAM_CELL_LOWEST_ELEVATION, odd_dir)
