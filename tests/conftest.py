from __future__ import annotations

import os
from pathlib import Path
from unittest import mock

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tallyflow.session import build_session
from tallyflow.streaming.job import Job
from tallyflow.streaming.store import JobStore
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_input_file, publish_unless_stopped, settings

# Disable Hypothesis timing checks, since Spark jobs from other tests may keep the machine busy.
hypothesis.settings.register_profile(
    "patient", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("patient")


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    session = build_session(
        "tallyflow tests",
        {
            "spark.master": "local[*, 2]",  # Retry a failed task once, to mimic a cluster.
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.buffer.pageSize": "1m",
            # Use an unusual UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits():
    with mock.patch.object(JobStore, "_publish", publish_unless_stopped):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_tables().items():
        write_input_file(directory, table, rows)
    return str(directory)


@pytest.fixture
def job(spark, tmp_path) -> Job:
    """Return a job with empty input and output directories whose names require URI escaping."""
    return Job(spark, str(tmp_path / "in put"), str(tmp_path / "out put"))


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Disable automatic broadcast joins to exercise the code paths for large inputs."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
