"""Shared Spark session for the tests; table folders come from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

HERE = os.path.dirname(os.path.abspath(__file__))
REPO = os.path.dirname(HERE)
sys.path.insert(0, HERE)
sys.path.insert(0, REPO)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["PYTHONPATH"] = os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")])
    scratch = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[8]").appName("tracklake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
               .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from compare import data_dir
    return data_dir("odd")
