"""Shared fixtures for Spark sessions and ratings datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starweigh.session import build_session
from starweigh.storage.scratch import SMALL_TABLE_BYTES_KEY
from tests.sites import edge_case_tables, write_dataset
from tests.skew import PARTITIONS

# Thousands of tiny queries don't benefit from the optimizing JIT and would fill the default code cache.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session in a time zone far from UTC, to expose accidental use of local time."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """A session with small-table optimizations disabled, to force the large-data code paths."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def unaided(spark: SparkSession) -> SparkSession:
    """A session with broadcast joins and AQE disabled, so only salting can mitigate key skew."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the ``spark`` and ``spark_at_scale`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_site() -> str:
    """Path to a generated dataset with about 6,000 ratings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_site() -> str:
    """Path to a generated dataset with about 60,000 ratings, enough to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset built from ``tests.sites.edge_case_tables``."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
