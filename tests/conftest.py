"""Shared fixtures: one local Spark session and the extract tables used by the tests.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import data_dir

from crashlens.sources.schemas import EXTRACT_NAMES
from crashlens.sources.tables import read_extract

@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("crashlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def load_tables(spark: SparkSession, scale: str) -> dict:
    return {name: read_extract(spark, data_dir(scale), name) for name in EXTRACT_NAMES}


@pytest.fixture(scope="session")
def sf001(spark):
    return load_tables(spark, "sf0.01")


@pytest.fixture(scope="session")
def odd(spark):
    return load_tables(spark, "odd")
