"""Per-post and per-author reports over bronze or silver.

Rankings use :func:`postlake.operators.ranking.top_n_per_group`, so a hot tag
with millions of posts or authors is ranked across many tasks. Lists in the
output (tags of a post, names of a user) are bounded by what one post or one
author carries, never by table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import post_day
from postlake.operators.ranking import top_n_per_group


def post_peak_engagement(silver: DataFrame) -> DataFrame:
    """Per post id: observations, distinct search tags, peak counts and its earliest day."""
    return (
        silver.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("search_tag").alias("search_tags"),
            F.max("like_count").alias("peak_like_count"),
            F.max("retweet_count").alias("peak_retweet_count"),
            F.min(post_day("posted_at_raw")).alias("post_day"),
        )
    )


def refetch_changes(silver: DataFrame) -> DataFrame:
    """Posts seen again under the same tag with a different like count."""
    return (
        silver.where(F.col("post_id").isNotNull())
        .groupBy("search_tag", "post_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("like_count").alias("min_likes"),
            F.max("like_count").alias("max_likes"),
        )
        .where(F.col("min_likes").isNotNull() & (F.col("min_likes") != F.col("max_likes")))
    )


def cross_tag_posts(bronze: DataFrame) -> DataFrame:
    """Posts fetched under two or more distinct typed search tags, with those tags sorted."""
    return (
        bronze.where(F.col("post_id").isNotNull())
        .select("post_id", "search_tag")
        .distinct()
        .groupBy("post_id")
        .agg(F.array_sort(F.collect_list("search_tag")).alias("search_tags"))
        .withColumn("tag_count", F.size("search_tags").cast("bigint"))
        .where(F.col("tag_count") >= 2)
    )


def top_posts_by_tag(bronze: DataFrame, n: int = 10) -> DataFrame:
    """Per typed tag, the ``n`` posts with the highest peak like count, ties by post id."""
    peaks = (
        bronze.where(F.col("post_id").isNotNull() & F.col("like_count").isNotNull())
        .groupBy("search_tag", "post_id")
        .agg(F.max("like_count").alias("peak_likes"))
    )
    order = [F.col("peak_likes").desc(), F.col("post_id").asc()]
    return top_n_per_group(peaks, ["search_tag"], order, n).select(
        "search_tag", F.col("rank").cast("int"), "post_id", "peak_likes"
    )


def top_users_by_tag(silver: DataFrame, n: int = 10) -> DataFrame:
    """Per typed tag, the ``n`` authors with the most likes (NULL as 0), ties by username."""
    per_user = (
        silver.where(F.col("username").isNotNull())
        .groupBy("search_tag", "username")
        .agg(
            F.coalesce(F.sum("like_count"), F.lit(0)).cast("bigint").alias("like_count"),
            F.count(F.lit(1)).alias("post_count"),
        )
    )
    order = [F.col("like_count").desc(), F.col("username").asc()]
    return top_n_per_group(per_user, ["search_tag"], order, n).select(
        "search_tag", F.col("rank").cast("int"), "username", "like_count", "post_count"
    )


def user_activity_span(bronze: DataFrame) -> DataFrame:
    """Per author: distinct posts, first and last post day, active days and typed tags."""
    return (
        bronze.where(F.col("username").isNotNull())
        .withColumn("_day", post_day("posted_at_raw"))
        .groupBy("username")
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.min("_day").alias("first_day"),
            F.max("_day").alias("last_day"),
            F.count_distinct("_day").alias("active_days"),
            F.count_distinct("search_tag").alias("search_tags"),
        )
    )


def user_renames(bronze: DataFrame) -> DataFrame:
    """Authors seen under two or more display names, the names sorted by code point."""
    return (
        bronze.where(F.col("username").isNotNull() & F.col("display_name").isNotNull())
        .select("username", "display_name")
        .distinct()
        .groupBy("username")
        .agg(F.array_sort(F.collect_list("display_name")).alias("display_names"))
        .withColumn("name_count", F.size("display_names").cast("bigint"))
        .where(F.col("name_count") >= 2)
    )


def user_name_history(bronze: DataFrame) -> DataFrame:
    """Per author and display name: first and last post day seen under it, distinct posts and rows.

    Dates the renames behind the user dimension's one row per (username,
    display name). Rows without a username are left out; a NULL display name
    is its own value.
    """
    return (
        bronze.where(F.col("username").isNotNull())
        .withColumn("_day", post_day("posted_at_raw"))
        .groupBy("username", "display_name")
        .agg(
            F.min("_day").alias("first_day"),
            F.max("_day").alias("last_day"),
            F.count_distinct("post_id").alias("posts"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def tag_author_concentration(silver: DataFrame) -> DataFrame:
    """Per typed tag: authors, total likes, the top author's likes and their share of the total.

    NULL likes count as 0 and rows without a username are left out; the
    share is NULL when the tag has no likes. A share near 1 means one account
    drives the tag. Per-author sums are combined map-side, and the per-tag
    step reads one row per author, so a hot tag never gathers its posts.
    """
    per_author = (
        silver.where(F.col("username").isNotNull())
        .groupBy("search_tag", "username")
        .agg(F.coalesce(F.sum("like_count"), F.lit(0)).cast("bigint").alias("_likes"))
    )
    return (
        per_author.groupBy("search_tag")
        .agg(
            F.count(F.lit(1)).alias("authors"),
            F.sum("_likes").cast("bigint").alias("like_count"),
            F.max("_likes").alias("top_author_likes"),
        )
        .withColumn(
            "top_author_share",
            F.when(F.col("like_count") > 0, F.col("top_author_likes") / F.col("like_count")),
        )
    )
