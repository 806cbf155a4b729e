"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="logpulse-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("logpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
