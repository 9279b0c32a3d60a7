"""Shared fixtures: one local Spark session and the folders of landed tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidemark-test-")
    session = (SparkSession.builder.master("local[8]").appName("tidemark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", os.environ.get("TEST_SESSION_TIME_ZONE", "UTC"))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)
