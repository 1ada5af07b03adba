"""Fixtures for the shared Spark session, sample datasets and empty environments."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pingtrail.environment import Environment
from pingtrail.jobs.migrations import migrate
from pingtrail.jobs.setup import set_up
from pingtrail.session import local_session
from pingtrail.settings import override_conf
from tests.builders import STRESS_CONF
from tests.odd_fleet import write_edge_case_dataset

TEST_SPARK_CONF = {
    "spark.driver.memory": "6g",
    # Disable the optimising JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    # Fail tests on implicit cross joins caused by missing join keys.
    "spark.sql.crossJoin.enabled": "false",
}


def pytest_sessionstart() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the sample data sets sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(os.cpu_count() or 2, TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    with override_conf(spark, STRESS_CONF):
        yield spark


@pytest.fixture(params=["default", "strained"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(
        "spark" if request.param == "default" else "strained"
    )


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd-fleet"))


@pytest.fixture
def env(spark: SparkSession, tmp_path: Path) -> Environment:
    environment = Environment.open(spark, str(tmp_path), "dev")
    set_up(environment)
    migrate(environment)
    return environment
