import os
from pathlib import Path

import pytest

from tests.hostile import generate_edge_case_tables
from tests.support import write_sources
from tillbook.session import build_session
from tillbook.sources.tables import Sources

# Tests only read job-end events and completed-stage metrics from the event log.
EXCLUDED_LOG_EVENTS = [
    *(
        f"SparkListener{event}"
        for event in ("TaskStart", "TaskEnd", "JobStart", "StageSubmitted")
    ),
    *(
        f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
        for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
    ),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return the shared SparkSession. It uses a non-UTC time zone to verify that results do not depend on it."""
    session = build_session(
        os.cpu_count(),
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_LOG_EVENTS),
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.shuffle.partitions": "4",
            # The suite runs thousands of tiny tasks, so keep memory allocation overhead low.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources_of(spark, tmp_path):
    """Return a factory that builds ``Sources`` from tables given as lists of rows."""
    return lambda **tables: Sources(
        spark, write_sources(tmp_path / "sources", **tables)
    )
