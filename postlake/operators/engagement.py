"""Engagement reports over silver and the daily engagement table.

Every report aggregates first, so later steps (shares, rolling sums, ranks)
work on one row per tag and day or less, never on raw posts. A search tag is
always taken exactly as typed: ``Marolada`` and ``marolada`` are two tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import local_hour, normalize_source, post_day, retweet_class, source_family
from postlake.operators.ranking import first_n, rank_all, top_n_per_group


def _sums(*extra):
    return [
        F.count(F.lit(1)).alias("post_count"),
        F.sum("retweet_count").cast("bigint").alias("retweet_count"),
        F.sum("like_count").cast("bigint").alias("like_count"),
        *extra,
    ]


def tag_totals(daily: DataFrame) -> DataFrame:
    """Roll the daily table up to the tag: posts are the sum of the daily counts."""
    return daily.groupBy("search_tag").agg(
        F.sum("post_count").cast("bigint").alias("post_count"),
        F.sum("retweet_count").cast("bigint").alias("retweet_count"),
        F.sum("like_count").cast("bigint").alias("like_count"),
    )


def leaderboard_order() -> list:
    """Likes descending with NULL last, then tag ascending."""
    return [F.col("like_count").desc_nulls_last(), F.col("search_tag").asc_nulls_first()]


def tag_leaderboard(daily: DataFrame, k: int | None = 20) -> DataFrame:
    """Tag totals ranked by likes (NULL last), ties by tag; the first ``k`` rows.

    ``k=None`` ranks every tag. A bounded ``k`` runs as a distributed top-k.
    """
    totals = tag_totals(daily)
    ranked = (
        first_n(totals, leaderboard_order(), k, "position")
        if k is not None
        else rank_all(totals, leaderboard_order(), "position")
    )
    return ranked.select(
        F.col("position").cast("int"), "search_tag", "post_count", "retweet_count", "like_count"
    )


def engagement_by_source_family(silver: DataFrame) -> DataFrame:
    """Posts, retweets and likes per searched tag and client family."""
    family = source_family(normalize_source("source_label"))
    return (
        silver.withColumn("source_family", family)
        .groupBy("search_tag", "source_family")
        .agg(*_sums())
    )


def source_label_variants(silver: DataFrame) -> DataFrame:
    """Per raw client label (exact text, NULL included): its family and the silver rows carrying it."""
    return (
        silver.groupBy("source_label")
        .agg(F.count(F.lit(1)).alias("post_count"))
        .select("source_label", source_family(normalize_source("source_label")).alias("source_family"), "post_count")
    )


def fact_by_retweet_class(silver: DataFrame) -> DataFrame:
    """Per searched tag and retweet class: rows, likes and likes per counted row."""
    return (
        silver.withColumn("retweet_class", retweet_class("retweet_count"))
        .groupBy("search_tag", "retweet_class")
        .agg(
            F.count(F.lit(1)).alias("post_count"),
            F.sum("like_count").cast("bigint").alias("like_count"),
            F.avg("like_count").alias("avg_likes"),
        )
    )


def retweet_share_by_tag(silver: DataFrame) -> DataFrame:
    """Per searched tag: rows, rows retweeted at least once, and their share."""
    retweeted = F.count_if(F.coalesce(F.col("retweet_count") > 0, F.lit(False)))
    return (
        silver.groupBy("search_tag")
        .agg(F.count(F.lit(1)).alias("post_count"), retweeted.alias("retweeted"))
        .withColumn("share", F.col("retweeted") / F.col("post_count"))
    )


def _with_share(counts: DataFrame, by: list[str], count_col: str = "post_count") -> DataFrame:
    """Add ``share`` = count / total of its ``by`` group, via a join to group totals."""
    totals = counts.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    cond = None
    for c in by:
        term = counts[c].eqNullSafe(totals[c])
        cond = term if cond is None else cond & term
    return counts.join(totals, cond, "inner").select(
        counts["*"], (counts[count_col] / totals["_total"]).alias("share")
    )


def language_mix_by_tag(silver: DataFrame) -> DataFrame:
    """Per searched tag and language (NULL is a group, ``und`` an ordinary value): rows and share."""
    counts = silver.groupBy("search_tag", "lang").agg(F.count(F.lit(1)).alias("post_count"))
    return _with_share(counts, ["search_tag"])


def tag_share_of_voice(silver: DataFrame) -> DataFrame:
    """Per post day and searched tag: rows and their share of the day's rows."""
    counts = (
        silver.withColumn("post_day", post_day("posted_at_raw"))
        .where(F.col("post_day").isNotNull())
        .groupBy("post_day", "search_tag")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )
    return _with_share(counts, ["post_day"])


def hourly_activity(silver: DataFrame) -> DataFrame:
    """Per searched tag and local hour as written (NULL when unreadable): rows and likes."""
    return (
        silver.withColumn("hour", local_hour("posted_at_raw"))
        .groupBy("search_tag", "hour")
        .agg(F.count(F.lit(1)).alias("post_count"), F.sum("like_count").cast("bigint").alias("like_count"))
    )


def _daily_likes(silver: DataFrame) -> DataFrame:
    """Per tag and valid post day: rows and likes, NULL likes counted as 0."""
    return (
        silver.withColumn("post_day", post_day("posted_at_raw"))
        .where(F.col("post_day").isNotNull())
        .groupBy("search_tag", "post_day")
        .agg(
            F.count(F.lit(1)).alias("post_count"),
            F.coalesce(F.sum("like_count"), F.lit(0)).cast("bigint").alias("like_count"),
        )
    )


def daily_engagement_filled(silver: DataFrame) -> DataFrame:
    """Per tag, one row for every calendar day from its first to its last post day.

    Quiet days carry zeros. The calendar is generated per tag from its span
    and outer-joined to the observed days.
    """
    daily = _daily_likes(silver)
    spans = daily.groupBy("search_tag").agg(
        F.min("post_day").alias("_first"), F.max("post_day").alias("_last")
    )
    calendar = spans.select(
        "search_tag",
        F.explode(
            F.sequence(F.col("_first").cast("date"), F.col("_last").cast("date"), F.expr("INTERVAL 1 DAY"))
        ).alias("_d"),
    ).select("search_tag", F.col("_d").cast("timestamp_ntz").alias("post_day"))
    return calendar.join(daily, ["search_tag", "post_day"], "left").select(
        "search_tag",
        "post_day",
        F.coalesce("post_count", F.lit(0)).cast("bigint").alias("post_count"),
        F.coalesce("like_count", F.lit(0)).cast("bigint").alias("like_count"),
    )


def rolling_7day_likes(silver: DataFrame) -> DataFrame:
    """Per tag and observed day: that day's likes and those of the six calendar days before.

    The frame is a range over the day number, so missing days add nothing. The
    window runs over one row per tag and day, never over raw posts.
    """
    daily = _daily_likes(silver).withColumn("_dn", F.unix_date(F.col("post_day").cast("date")))
    week = Window.partitionBy("search_tag").orderBy("_dn").rangeBetween(-6, 0)
    return daily.select(
        "search_tag",
        "post_day",
        F.col("like_count").alias("likes_day"),
        F.sum("like_count").over(week).cast("bigint").alias("likes_7d"),
    )


def daily_top_tags(silver: DataFrame, n: int = 3) -> DataFrame:
    """For each post day, the ``n`` tags with the most likes, ties by tag."""
    daily = _daily_likes(silver)
    order = [F.col("like_count").desc(), F.col("search_tag").asc_nulls_first()]
    top = top_n_per_group(daily, ["post_day"], order, n)
    return top.select("post_day", F.col("rank").cast("int"), "search_tag", "like_count")


def weekly_tag_growth(silver: DataFrame) -> DataFrame:
    """Per tag and week (starting Monday): likes, the previous week's likes and the change.

    The previous week is found by joining on ``week_start - 7 days``, so a
    week without posts counts as 0 rather than skipping to an older week.
    """
    weekly = (
        silver.withColumn("post_day", post_day("posted_at_raw"))
        .where(F.col("post_day").isNotNull())
        .withColumn("week_start", F.date_trunc("week", F.col("post_day")).cast("date"))
        .groupBy("search_tag", "week_start")
        .agg(F.coalesce(F.sum("like_count"), F.lit(0)).cast("bigint").alias("likes"))
    )
    prev = weekly.select(
        F.col("search_tag").alias("_tag"),
        F.date_add("week_start", 7).alias("_next_week"),
        F.col("likes").alias("prev_likes"),
    )
    joined = weekly.join(
        prev,
        weekly["search_tag"].eqNullSafe(prev["_tag"]) & (weekly["week_start"] == prev["_next_week"]),
        "left",
    )
    return joined.select(
        "search_tag",
        "week_start",
        "likes",
        F.coalesce("prev_likes", F.lit(0)).cast("bigint").alias("prev_likes"),
        (F.col("likes") - F.coalesce("prev_likes", F.lit(0))).cast("bigint").alias("change"),
    )
