"""Spark SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword argument visible under its name.

    The names are bound as DataFrame parameters of the query rather than
    session-wide temp views, so concurrent callers never see each other's tables.
    Reference a table in the query as ``{name}``.
    """
    return spark.sql(query, **tables)
