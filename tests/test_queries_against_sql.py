"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from highground.operators.blocks import MAX_LEAF_TARGETS
from highground.operators.staging import BROADCAST_LIMIT_KEY
from highground.queries.catalogue import QUERIES
from tests.catalogue import REFERENCE_SQL
from tests.compare import assert_matches_sql
from tests.worlds import generate_dirty_world

NO_BROADCAST_CONFIG = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def finished_runs():
    return {}


@pytest.fixture
def answer(request, spark, finished_runs, name):
    """Return a function that gets the result of query ``name`` for a data directory.

    Query planning dominates the runtime on tables this small, so the first case of a test runs
    all of its selected cases concurrently, each in its own Spark session, and caches the results.
    """

    def run_query(query_name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[query_name](session, data_dir).toArrow()

    def get_result(data_dir, settings=None):
        if request.function not in finished_runs:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            query_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(max_workers=5) as pool:
                futures = {
                    query_name: pool.submit(
                        run_query, query_name, data_dir, settings or {}
                    )
                    for query_name in query_names
                }
            finished_runs[request.function] = futures
        return finished_runs[request.function][name].result()

    return get_result


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_dirty_data(answer, odd_dir, name):
    assert_matches_sql(answer(odd_dir), REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_extreme_values(answer, extreme_dir, name):
    assert_matches_sql(answer(extreme_dir), REFERENCE_SQL[name], extreme_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(answer, medium_dir, name):
    assert_matches_sql(answer(medium_dir), REFERENCE_SQL[name], medium_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(answer, empty_dir, name):
    if name in REFERENCE_SQL:
        assert_matches_sql(answer(empty_dir), REFERENCE_SQL[name], empty_dir)
    else:
        assert answer(empty_dir).num_rows == 0


@pytest.mark.parametrize(
    "name",
    [
        "evacuation_plan",
        "regional_evacuation_runs",
        "three_nearest_safe_cities",
        "nearest_high_ground",
        "place_own_elevation",
        "flooded_roads",
        "stream_current_places",
        "cut_off_places",
        "flood_exposure_by_month",
        "stream_flood_zone_edits",
        "stream_population_jumps",
    ],
)
def test_matches_sql_with_broadcast_joins_disabled(answer, odd_dir, name):
    assert_matches_sql(
        answer(odd_dir, NO_BROADCAST_CONFIG), REFERENCE_SQL[name], odd_dir
    )


@pytest.fixture(scope="module")
def stacked_dir(tmp_path_factory):
    """Write the dirty dataset plus more co-located cities, harbours and villages than fit in a leaf block."""
    world = generate_dirty_world(seed=3)
    ids = count(10**11)
    for i in range(MAX_LEAF_TARGETS + 1):
        world.city(next(ids), (500, 20), f"Copy {i % 3}")
        world.harbour(next(ids), (740, 20))
        world.place(next(ids), (620, 20), f"Import {i % 50}", 0, population=str(i))
    return world.write(tmp_path_factory.mktemp("stacked"))


@pytest.mark.parametrize(
    "name",
    [
        "evacuation_plan",
        "evacuation_plan_intended_rules",
        "evacuation_scenario_sweep",
        "regional_evacuation_runs",
        "nearest_safe_city",
        "nearest_harbour",
        "nearest_city_anywhere",
        "nearest_city_great_circle",
        "three_nearest_safe_cities",
        "expanding_ring_search",
        "harbour_load",
    ],
)
def test_matches_sql_on_colocated_rows(answer, stacked_dir, name):
    assert_matches_sql(answer(stacked_dir), REFERENCE_SQL[name], stacked_dir)
