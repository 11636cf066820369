"""Shared fixtures for Spark sessions and data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chargelake import settings
from chargelake.session import build_session
from chargelake.sources.lakehouse import Lakehouse
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "chargelake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session with low thresholds, so small inputs trigger the plans for large, skewed data.

    Its time zone is far from UTC, which must not change any result.
    """
    session = spark.newSession()
    overrides = {
        settings.SHUFFLE_PARTITIONS: 4,
        settings.BROADCAST_BYTES: -1,
        settings.HOT_KEY_ROWS: 12,
        settings.RANGE_ROWS: 1,
        settings.TASK_GRAPH_EDGES: 10,
        settings.MAX_LINES_PER_CHUNK: 10,
        settings.COMPACTION_BATCHES: 2,
    }
    for setting, value in overrides.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(
        spark, str(tmp_path / "the lake"), prefix=f"t{os.urandom(4).hex()}_"
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
