from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("postlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 lake folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_lake(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def lake(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def work(spark) -> str:
    """A fresh folder in the session's shared directory for tables a test writes."""
    from postlake.sources.lake import new_work_dir

    return new_work_dir(spark, "test")
