"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from reelrank import limits
from reelrank.session import build_session
from reelrank.sources.scratch import CHECKPOINT_DIR_KEY
from tests.awkward_data import write_edge_case_tables
from tests.support import spark_settings

# Limits low enough for a few hundred rows to exercise every code path intended for very large data.
TINY_LIMITS = {
    limits.BROADCAST_BYTES.key: 0,
    limits.GROUP_ROWS.key: 20,
    limits.BLOCK_ROWS.key: 300,
    limits.TILE_VECTORS.key: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> Path:
    """Create a temporary directory that simulates storage shared by a cluster's executors."""
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    settings = {
        CHECKPOINT_DIR_KEY: str(shared_dir),
        "spark.driver.memory": "4g",
        # On data this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("reelrank-tests", "local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_limits(spark):
    with spark_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request):
    """Run a test with default limits (broadcasts) and with tiny limits (tiling, salted joins and sliced windows)."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
