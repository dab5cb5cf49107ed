"""Fixtures for the shared SparkSession, sample tables, and settings that run small data through large-scale code paths."""

import os

import pytest

from grantmill.operators import skew
from grantmill.session import build_session
from grantmill.sources import buckets
from grantmill.sources.landing import Landing
from grantmill.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.driver.memory": "6g",
            # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large data: disable auto-broadcast and partition coalescing, and lower the skew and bucket thresholds."""
    monkeypatch.setattr(skew, "ROWS_PER_SPLIT", 20)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    ):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with default settings, then the edge-case tables with `as_if_large` settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
