"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from reachtally.session import build_session
from reachtally.sources.tables import (
    ACTIONS,
    ACTIVITIES,
    DELIVERIES,
    SEQUENCES,
    with_partition_dates,
)
from tests.rows import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with its own DST transitions, which must not affect results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
            for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_tables(scale_factor: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with about 28,000 activities."""
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Sample tables with ten times as many rows, enough to evaluate a model or a sketch."""
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with many nulls, ties, duplicates and boundary timestamps."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def split_dir(spark, sample_dir, tmp_path_factory):
    """Sample tables with activities partitioned by week and snapshots by date."""
    data_dir = str(tmp_path_factory.mktemp("split"))
    activities = with_partition_dates(ACTIVITIES.read(spark, sample_dir))
    activities.write.partitionBy("week_ending").parquet(ACTIVITIES.path(data_dir))
    for table in (ACTIONS, SEQUENCES):
        table.read(spark, sample_dir).write.partitionBy("updated_date").parquet(
            table.path(data_dir)
        )
    DELIVERIES.read(spark, sample_dir).write.parquet(DELIVERIES.path(data_dir))
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """A function that appends a file to each of this test's tables and returns their directory."""
    return lambda **rows: write_tables(tmp_path / "sources", **rows)


@pytest.fixture
def output_dir(tmp_path):
    """The output directory for this test's jobs."""
    return str(tmp_path / "output")
