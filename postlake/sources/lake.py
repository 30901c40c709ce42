"""A lake folder: the input tables of the post lake under one root directory.

Input tables live at ``<root>/<name>.parquet`` and are read with their
declared schemas. Jobs write their own tables under a fresh folder inside the
shared directory the session names in ``spark.checkpoint.dir``; that directory
must be visible to every executor, which a machine-local folder is not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from postlake.schemas import LAKE_TABLES


def read_lake_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan input table ``name`` of the lake folder ``root`` with its declared schema."""
    return spark.read.schema(LAKE_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def fetch_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_lake_table(spark, root, "fetch_runs")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lake_table(spark, root, "landing_lines")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_lake_table(spark, root, "landing_files")


def post_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_lake_table(spark, root, "post_archive")


def bronze_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_lake_table(spark, root, "bronze_posts")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide directory named by the session, for tables jobs write.

    Raises when the session names none: job outputs must not land on a
    machine-local disk that other executors cannot read.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a directory every executor can reach"
        )
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared directory."""
    return f"{shared_dir(spark)}/postlake/{job}-{uuid.uuid4().hex}"
