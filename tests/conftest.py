"""Shared fixtures: one local Spark session and helpers that build line tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tallyline.session import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(app_name="tallyline-tests", cores=4, shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tallyline-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyline-test-")


BASE_TIME = dt.datetime(2026, 1, 5, 12, 0, 0)


def line_table(spark: SparkSession, values, source: str = "f/w01/p0.txt", loaded_at: dt.datetime = BASE_TIME):
    """A delivered line table holding ``values`` as consecutive lines of one file."""
    rows = [(source, i + 1, v, loaded_at) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP")


def files_table(spark: SparkSession, files: dict[str, list[str]], step_days: int = 1):
    """Several delivered files; file i is loaded ``i * step_days`` days after the first."""
    rows = []
    for i, (source, values) in enumerate(files.items()):
        t = BASE_TIME + dt.timedelta(days=i * step_days)
        rows += [(source, j + 1, v, t) for j, v in enumerate(values)]
    return spark.createDataFrame(rows, "source STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP")


def rows(df, *cols):
    """Result rows as tuples, in the frame's order."""
    picked = df.select(*cols) if cols else df
    return [tuple(r) for r in picked.collect()]
