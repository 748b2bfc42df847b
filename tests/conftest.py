"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from statframe import limits
from statframe.plans.registry import jobs
from statframe.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.running import JobRunner

# Thresholds low enough for a few rows to trigger the plans for large groups, lookups and files.
TINY_LIMITS = {
    limits.BROADCAST_BYTES: 400,
    limits.BLOCK_ROWS: 16,
    limits.GROUP_ROWS: 8,
    limits.SORTED_VALUES: 8,
    limits.SPLIT_BYTES: 40,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # On tiny tables the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.retainedExecutions": "2000",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    for limit, value in TINY_LIMITS.items():
        spark.conf.set(limit.setting, value)
    yield
    for limit in TINY_LIMITS:
        spark.conf.unset(limit.setting)


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default plan and the more distributed plan for large inputs."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def runs(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[..., JobRunner]:
    """Return a runner factory for jobs named in the selected tests, cached by directory and limits."""
    test_names = [
        item.name for item in request.session.items if "runs" in item.fixturenames
    ]
    job_names = [
        name for name in jobs() if any(name in test_name for test_name in test_names)
    ]

    @cache
    def get_runner(data_dir: str, tiny_limits: bool = False) -> JobRunner:
        return JobRunner(spark, job_names, data_dir, TINY_LIMITS if tiny_limits else {})

    return get_runner
