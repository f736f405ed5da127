"""Shared fixtures: one local Spark session, the test tables, and a fresh workspace per test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from quarry.session import SESSION_DEFAULTS, Workspace
from quarry.sinks.tables import OPEN_FILES_SETTING


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    builder = SparkSession.builder.master("local[4]").appName("quarry-tests")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(_data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copies of the tables with nulls, repeated rows and repeated keys, beside the scales."""
    return os.path.join(_data_root(), "odd")


@pytest.fixture
def workspace(spark, scratch) -> Workspace:
    return Workspace(spark, tempfile.mkdtemp(prefix="ws-", dir=scratch))


@pytest.fixture
def table_dir(scratch) -> str:
    """A folder for tables a test builds itself."""
    return tempfile.mkdtemp(prefix="tables-", dir=scratch)


@pytest.fixture
def open_files_of_writes(spark, monkeypatch):
    """Records the session's number of open files at every partitioned write."""
    seen, write = [], DataFrameWriter.partitionBy

    def recorded(writer, *columns):
        seen.append(int(spark.conf.get(OPEN_FILES_SETTING, "0")))
        return write(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", recorded)
    return seen
