"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_data_dir
from tradetape.session import (
    DENSE_GROUP_ROWS,
    MAX_BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    TILE_ROWS,
    build_session,
)

pytest.register_assert_rewrite("tests.compare")

# The suite runs thousands of tiny jobs that finish before the JVM's optimising JIT would pay off.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with a half-hour offset and DST.

    Results must not depend on the session time zone.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the smallest sample dataset."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a sample dataset with enough wallets to evaluate models and estimates."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write an edge-case dataset with ties, boundary values, hot keys and invalid values."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def everything_is_hot(spark):
    """Lower the row thresholds so that small inputs exercise the code paths for large data."""
    thresholds = {
        MIN_SLICE_ROWS: 2,
        TILE_ROWS: 4,
        DENSE_GROUP_ROWS: 2,
        MAX_BROADCAST_ROWS: 2,
    }
    for threshold, num_rows in thresholds.items():
        spark.conf.set(threshold.setting, num_rows)
    yield
    for threshold in thresholds:
        spark.conf.unset(threshold.setting)
