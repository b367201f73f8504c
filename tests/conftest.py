"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from highground.operators.staging import BROADCAST_LIMIT_KEY
from highground.session import build_session
from tests.worlds import World, generate_extreme_world, generate_dirty_world


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(settings):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    settings({BROADCAST_LIMIT_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(sample_data) -> str:
    return f"{sample_data}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(sample_data) -> str:
    return f"{sample_data}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return generate_dirty_world(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return generate_extreme_world(seed=2).write(tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return World().write(tmp_path_factory.mktemp("empty"))
