"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory with the sf0.001, sf0.01 and sf0.1 datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from playmill.session import build_session

# Thousands of tiny tasks run fastest with small memory pages and without the JVM's optimising compiler.
SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings, and restore the original values after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[dict[str, str]], None]) -> None:
    """Simulate a cluster by disabling partition coalescing and auto-broadcast joins and using a non-UTC time zone."""
    configure(CLUSTER_SETTINGS)
