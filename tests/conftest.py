"""Shared pytest fixtures."""

import os

import pytest

from fitloom.session import build_session
from tests import support
from tests.odd_tables import write_empty_tables, write_edge_case_tables

# Jobs on small tables finish before the optimising JIT compiler or a concurrent GC would pay off.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone far from UTC exposes date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.log.level": "OFF",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def learning_dir() -> str:
    """Return the directory of a dataset large enough for meaningful holdout accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tiny_dir, tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(tiny_dir, tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def start_jobs(spark, tmp_path_factory):
    """Run a module's jobs concurrently, since on small tables they spend most time waiting."""
    job_runs = []

    def start(data_dir: str, *jobs) -> support.JobRuns:
        job_runs.append(
            support.JobRuns(spark, data_dir, tmp_path_factory.mktemp("outputs"), jobs)
        )
        return job_runs[-1]

    yield start
    for runs in job_runs:
        runs.pool.shutdown(cancel_futures=True)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
