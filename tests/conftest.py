"""Spark session and snapshot fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playlytics.operators.skew import MIN_HOT_ROWS_SETTING
from playlytics.workspace import CHECKPOINT_SETTING
from tests.odd_snapshot import write_edge_case_snapshot, write_snapshot

pytest.register_assert_rewrite("tests.comparison")

# Force large-data code paths on small tables: no auto-broadcast, no partition coalescing, and a low hot-key threshold.
_LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    MIN_HOT_ROWS_SETTING: 3,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a small local session with a non-UTC time zone to expose time zone bugs. Tasks get two attempts."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    with SparkSession.builder.master("local[4,2]").config(
        map=settings
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths for one test."""
    configure(_LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a separate session that forces large-data code paths."""
    session = spark.newSession()
    for name, value in _LARGE_DATA_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic snapshot with 200 users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds the snapshot sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return the path to a small snapshot with malformed data and a hot key covering a third of each table."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a snapshot whose tables are all empty."""
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
