"""Shared fixtures: a session-scoped SparkSession and the sample data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from foresift.session import CHECKPOINT_DIR_KEY, build_session
from tests.awkward_tables import write_edge_case_tables

# The optimizing JIT is not worth its cost on tiny tables, and Hadoop spawns a process per local file.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=vfork",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone so that tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("foresift tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables with handwritten edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(f"{os.environ['TEST_DATA_DIR']}/sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def without_automatic_help(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE, which mask key skew in small tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
