"""Fixtures for the Spark session, shared tables and size limits that force large-scale plans."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallframe.session import build_session
from tests.support import override_limits


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="which folder of TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # The suite runs hundreds of queries too short to benefit from the JVM's optimizing JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("tests", local_cores=4, settings=settings)


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("tables", "sf0.01")
    )


@pytest.fixture
def tight(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that a few dozen rows trigger the large-scale query plans."""
    with override_limits(spark, task_rows=16, broadcast_values=2):
        yield


@pytest.fixture(params=["roomy", "tight"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default limits and once with the ``tight`` limits."""
    if request.param == "tight":
        request.getfixturevalue("tight")
