"""Reports over the post archive, where one post id may be stored many times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.schemas import ARCHIVE_COLUMNS


def archive_peak_posts(archive: DataFrame) -> DataFrame:
    """Per archived id: rows stored, distinct versions, peak counts and smallest username.

    One shuffle on all columns groups exact repeats (combined map-side); the
    per-id step then works on distinct versions with their repeat counts.
    """
    versions = archive.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("observations"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.max("likeCount").alias("peak_likes"),
        F.max("retweetCount").alias("peak_retweets"),
        F.max("replyCount").alias("peak_replies"),
        F.max("quoteCount").alias("peak_quotes"),
        F.min("user.username").alias("username"),
    )


def conversation_engagement(archive: DataFrame) -> DataFrame:
    """Per conversation: distinct posts, distinct replies, and the sum of the posts' peak likes.

    A post's peak likes come from all its rows; a post whose rows name several
    conversations counts in each.
    """
    peaks = archive.groupBy("id").agg(F.coalesce(F.max("likeCount"), F.lit(0)).alias("_peak"))
    members = (
        archive.where(F.col("conversationId").isNotNull())
        .groupBy("conversationId", "id")
        .agg(F.bool_or(F.col("inReplyToTweetId").isNotNull()).alias("_reply"))
    )
    return (
        members.join(peaks, "id")
        .groupBy("conversationId")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if("_reply").alias("replies"),
            F.sum("_peak").cast("bigint").alias("likes"),
        )
    )
