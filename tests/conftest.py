"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterline.session import session_builder
from tests import samples

_QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that retries failed tasks once and uses a time zone with DST."""
    session = (
        session_builder("meterline tests")
        .master("local[*,2]")
        # The optimising JIT compiler costs more than it saves on hundreds of tiny queries.
        .config("spark.driver.extraJavaOptions", _QUICK_START_JVM)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the smallest realistic dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to a realistic dataset with enough trips for tight statistical bounds."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables full of missing values, ties, duplicates and boundary values."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def lopsided(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write skewed edge-case tables where one trip accounts for a third of each table's rows."""
    return samples.write_tables(
        tmp_path_factory.mktemp("lopsided"), **samples.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
