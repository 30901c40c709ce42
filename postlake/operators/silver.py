"""Silver: exact de-duplication of bronze and the daily engagement aggregate.

Silver keeps one copy of each bronze row, where rows are equal only if they
agree in all 17 columns (NULL equals NULL, hashtag arrays compare element by
element in order). A post fetched again with grown counts, or under a second
search tag, is a different row and stays, so ``post_count`` counts distinct
observations rather than distinct post ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.schemas import POST_COLUMNS, SILVER_PARTITIONS


def dedupe_posts(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows over all 17 columns.

    Spark aggregates map-side before the shuffle and hashes on every column,
    so even a hot tag spreads evenly over the shuffle partitions.
    """
    return bronze.select(*POST_COLUMNS).distinct()


def duplicate_audit(bronze: DataFrame) -> DataFrame:
    """Per tag-day partition of bronze: its rows, its distinct rows, and whether any repeat.

    Equal rows are counted by grouping on every column, which treats NULLs as
    equal; a second, small aggregate adds up the groups of each partition.
    """
    groups = bronze.select(*POST_COLUMNS).groupBy(*POST_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        groups.groupBy(*SILVER_PARTITIONS)
        .agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("has_duplicates", F.col("total_rows") > F.col("distinct_rows"))
    )


def audit_from_daily(spark, bronze: DataFrame, daily: DataFrame) -> DataFrame:
    """The duplicate audit row from bronze and the daily table built from silver.

    Daily post counts sum to the silver rows, so silver is not scanned again.
    """
    total = bronze.agg(F.count(F.lit(1))).scalar()
    distinct = daily.agg(F.coalesce(F.sum("post_count"), F.lit(0)).cast("bigint")).scalar()
    return spark.range(1).select(
        total.alias("total_rows"),
        distinct.alias("distinct_rows"),
        (total > distinct).alias("has_duplicates"),
    )


def daily_engagement(silver: DataFrame) -> DataFrame:
    """Per searched tag and day of silver: rows, retweet sum and like sum.

    The tag is taken exactly as typed; a NULL date part forms its own group.
    A sum over only NULLs stays NULL. Days without posts have no row.
    """
    return silver.groupBy(*SILVER_PARTITIONS).agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum("retweet_count").cast("bigint").alias("retweet_count"),
        F.sum("like_count").cast("bigint").alias("like_count"),
    ).select("search_tag", "year", "month", "day", "post_count", "retweet_count", "like_count")


def monthly_engagement(silver: DataFrame) -> DataFrame:
    """Per searched tag, year and month: rows, retweet sum and like sum."""
    return silver.groupBy("search_tag", "year", "month").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum("retweet_count").cast("bigint").alias("retweet_count"),
        F.sum("like_count").cast("bigint").alias("like_count"),
    )
