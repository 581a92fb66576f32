"""Shared fixtures for the Spark session and test data archives."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.features.mart import mart_of_archive
from shelfcast.session import build_session, materialize, small_frame
from shelfcast.sources.warehouse import Warehouse
from tests.samples import edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Tests rerun the same plans on tiny tables, so codegen and file listing would otherwise dominate runtime.
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _test_data_dir() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "set TEST_DATA_DIR to the folder that holds sf0.001"
    )


@pytest.fixture(scope="session")
def small_archive() -> str:
    """Return the path to an archive of realistic sales for a small retail chain."""
    return os.path.join(_test_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    """Return the path to an archive with ten times as many sales as `small_archive`."""
    return os.path.join(_test_data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "awkward", "empty"])
def any_archive(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_archive")


@pytest.fixture(scope="session")
def small_mart(spark: SparkSession, small_archive: str) -> DataFrame:
    return materialize(mart_of_archive(spark, small_archive))


@pytest.fixture(scope="session")
def awkward_mart(spark: SparkSession, awkward_archive: str) -> DataFrame:
    return materialize(mart_of_archive(spark, awkward_archive))
