import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from foregauge.session import build_session
from foregauge.sources.store import Store
from tests.awkward import write_edge_case_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=4,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a non-UTC time zone, which must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Warsaw",
            "spark.ui.showConsoleProgress": "false",
            # Fast JIT compilation and small allocations speed up the thousands of tiny test jobs.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def store(spark, output_dir) -> Store:
    return Store(spark, output_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
