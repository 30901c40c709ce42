"""Searching the post archive: the fetch step restated as operators on a table.

A search keeps archive rows whose hashtags hold the tag (case-insensitive,
whole elements only), optionally in one language, whose local day falls in a
half-open window, newest first and capped. Rows are returned unchanged and
repeated archive rows count separately.

Recency reads the instant the date text denotes, with its UTC offset; rows
without a readable instant sort last. Ties go to the larger id, then to the
larger counts and the larger values of the other columns, so only exact repeats
stay interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import day_window, has_hashtag, is_valid_tag, lower_tag_set, post_instant
from postlake.operators.ranking import first_n, number_rows, rank_all
from postlake.schemas import ARCHIVE_COLUMNS


COUNTS = ["likeCount", "retweetCount", "replyCount", "quoteCount"]
BLOCK_ROWS = 200


def _version_order() -> list[Column]:
    """Stored versions of one post: larger counts first, i.e. the later observation, then the other columns in order."""
    others = [c for c in ARCHIVE_COLUMNS if c != "id" and c not in COUNTS]
    return [F.col(c).desc_nulls_last() for c in COUNTS + others]


def newest_first() -> list[Column]:
    """Sort order: newest instant first (unreadable last), larger id, then the order of versions."""
    return [post_instant("date").desc_nulls_last(), F.col("id").desc_nulls_last(), *_version_order()]


def filter_hashtag(archive: DataFrame, tag: str) -> DataFrame:
    """Rows carrying ``tag`` as a whole hashtag, ignoring case."""
    return archive.where(has_hashtag("hashtags", tag))


def filter_language(archive: DataFrame, lang: str = "pt") -> DataFrame:
    """Rows whose language code equals ``lang`` exactly. Pushed down to the scan."""
    return archive.where(F.col("lang") == F.lit(lang))


def filter_date_range(archive: DataFrame, since: str | None, until: str | None = None) -> DataFrame:
    """Rows whose local day (first ten characters, a valid date) is in ``[since, until)``."""
    return archive.where(day_window("date", since, until))


def filter_trailing_days(archive: DataFrame, run_date: str, days: int = 30) -> DataFrame:
    """Rows from ``days`` days before ``run_date`` up to, not including, ``run_date``."""
    from datetime import date, timedelta

    since = (date.fromisoformat(run_date) - timedelta(days=days)).isoformat()
    return filter_date_range(archive, since, run_date)


def _recent_enough(posts: DataFrame, n: int) -> DataFrame:
    """Rows that can be among the ``n`` newest: those at or after the cutoff hour.

    An hourly count of instants (one small row per hour) gives the latest
    hour H with at least ``n`` rows at or after it; the ``n`` newest rows all
    lie in hours from H on, so every other row is dropped before the top-k.
    Without such an hour (fewer than ``n`` readable instants) nothing is dropped.
    This keeps the top-k's final merge to about ``n`` rows instead of ``n``
    per input partition.
    """
    instant = post_instant("date")
    hours = (
        posts.where(instant.isNotNull())
        .groupBy(F.date_trunc("hour", instant).alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    newer = Window.orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cutoff = (
        hours.withColumn("_at_or_after", F.sum("_n").over(newer))
        .where(F.col("_at_or_after") >= F.lit(n))
        .agg(F.max("_hour"))
        .scalar()
    )
    return posts.where(cutoff.isNull() | (instant >= cutoff))


def cap_results(posts: DataFrame, max_rows: int | None, with_rank: bool = True) -> DataFrame:
    """At most ``max_rows`` rows, the newest, ties by larger id; ``rank`` numbers them.

    ``None`` or ``0`` means no cap: every row is ranked. A positive cap prunes
    by an hourly histogram, then runs a distributed top-k that never sorts the
    whole input.
    """
    order = newest_first()
    if max_rows:
        ranked = first_n(_recent_enough(posts, max_rows), order, max_rows)
    else:
        ranked = rank_all(posts, order)
    if not with_rank:
        return ranked.drop("rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def search_posts(
    archive: DataFrame,
    tag: str,
    since: str | None,
    until: str | None,
    max_rows: int | None,
    lang: str | None = "pt",
) -> DataFrame:
    """The full search: tag, language, window and cap, in one scan; ranked newest first.

    The language test and the text bounds of the window reach the Parquet scan.
    """
    cond = has_hashtag("hashtags", tag) & day_window("date", since, until)
    if lang is not None:
        cond = cond & (F.col("lang") == F.lit(lang))
    return cap_results(archive.where(cond), max_rows)


def hashtag_feed(archive: DataFrame, tag: str, since: str, max_rows: int | None = None) -> DataFrame:
    """Second fetch mode: any language, no end date, optional cap; rows unchanged, no rank."""
    matches = archive.where(has_hashtag("hashtags", tag) & day_window("date", since, None))
    if not max_rows:
        return matches
    return cap_results(matches, max_rows, with_rank=False)


def accepted_runs(runs: DataFrame) -> DataFrame:
    """Fetch runs whose typed tag is only letters, digits and underscores."""
    return runs.where(is_valid_tag("search_tag"))


def archive_keys(runs: DataFrame, archive: DataFrame, keep: Sequence[str] = ARCHIVE_COLUMNS) -> DataFrame:
    """The archive rows that carry a hashtag of some run, once per such hashtag, in blocks of their order.

    Each hashtag's rows are numbered newest first (``_place``), and every ``BLOCK_ROWS`` of them form a
    ``_block``. A block is small however popular its hashtag is, so it can be handed to each run that needs
    it. ``_post`` holds the columns named in ``keep``.
    """
    tags = runs.select(F.lower("search_tag").alias("_tag")).distinct()
    day = F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd")
    versions = Window.partitionBy("id").orderBy(*_version_order())  # before a post is listed under each of its hashtags
    stored = archive.where(day.isNotNull() & (F.size("hashtags") > 0)).withColumn("_version", F.row_number().over(versions))
    posts = stored.select(
        F.explode(lower_tag_set("hashtags")).alias("_tag"), day.alias("_day"), F.col("lang").alias("_lang"), post_instant("date").alias("_instant"),
        F.col("id").alias("_id"), "_version", F.struct(*keep).alias("_post"),
    ).join(tags, "_tag", "left_semi")
    order = [F.col("_instant").desc_nulls_last(), F.col("_id").desc_nulls_last(), F.col("_version")]
    numbered = number_rows(posts, ["_tag"], order, "_place").drop("_instant", "_id", "_version")
    return numbered.withColumn("_block", F.floor((F.col("_place") - 1) / BLOCK_ROWS))


def match_runs(runs: DataFrame, keys: DataFrame) -> DataFrame:
    """How many archive rows of each day and block match each run, before any cap, as ``_matched``.

    The window test is a range join, made an equi-join: each run is expanded
    into the days of its window (a feed run's open window ends at the
    archive's last day) and meets the counts of its hashtag on (tag, day). A
    popular hashtag's rows are thus counted once and not listed for every run of it.
    ``_cap`` is the run's cap (NULL for none), ``_since`` and ``_end`` its first and last day.
    """
    counts = keys.groupBy("_tag", "_day", "_lang", "_block").agg(F.count(F.lit(1)).alias("_matched"))
    last_day = keys.agg(F.max("_day")).scalar()
    since = F.try_to_date("since_date", "yyyy-MM-dd")
    is_search = F.col("mode") == F.lit("search")
    end = F.when(is_search, F.date_sub(F.try_to_date("until_date", "yyyy-MM-dd"), 1)).otherwise(last_day)
    r = runs.select(
        F.col("run_id"),
        F.lower("search_tag").alias("_tag"),
        F.when(is_search, F.col("lang")).alias("_run_lang"),
        is_search.alias("_is_search"),
        F.when(F.col("max_rows") > 0, F.col("max_rows")).alias("_cap"),
        since.alias("_since"),
        end.alias("_end"),
    )
    days = F.when(F.col("_since") <= F.col("_end"), F.sequence("_since", "_end", F.expr("INTERVAL 1 DAY")))
    return counts.join(r.withColumn("_day", F.explode(days)), ["_tag", "_day"]).where(_lang_fits(F.col("_lang")))


def _lang_fits(lang: Column) -> Column:
    return ~F.col("_is_search") | (lang == F.col("_run_lang"))


def ranked_matches(matched: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that each run keeps, with their ``rank`` in it: (``run_id``, ``rank``, ``_day``, ``_post``).

    ``matched`` is what :func:`match_runs` counted. The counts tell how many matches of a run lie in earlier
    blocks, so each block is ranked by itself, and blocks behind a run's cap are never joined. Nothing
    is sorted or shuffled per match, only per archive row and per block of a run.
    """
    run = ["run_id", "_tag", "_run_lang", "_is_search", "_cap", "_since", "_end"]
    earlier = Window.partitionBy("run_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    needed = (
        matched.groupBy(*run, "_block")
        .agg(F.sum("_matched").alias("_matched"))
        .withColumn("_before", F.coalesce(F.sum("_matched").over(earlier), F.lit(0)))
        .where(F.col("_cap").isNull() | (F.col("_before") < F.col("_cap")))
    )
    blocks = keys.groupBy("_tag", "_block").agg(F.array_sort(F.collect_list(F.struct("_place", "_day", "_lang", "_post"))).alias("_rows"))
    hits = F.filter("_rows", lambda x: x["_day"].between(F.col("_since"), F.col("_end")) & _lang_fits(x["_lang"]))
    ranked = needed.join(blocks, ["_tag", "_block"]).select("run_id", "_cap", "_before", F.posexplode(hits).alias("_at", "_row"))
    rank = (F.col("_before") + F.col("_at") + 1).cast("int")
    return ranked.where(F.col("_cap").isNull() | (rank <= F.col("_cap"))).select("run_id", rank.alias("rank"), "_row._day", "_row._post")


def search_runs(runs: DataFrame, archive: DataFrame, keep: Sequence[str] = ARCHIVE_COLUMNS) -> DataFrame:
    """Run every given fetch run's search over the archive in one job.

    Output: ``run_id``, ``rank`` and the archive columns in ``keep``.
    """
    keys = archive_keys(runs, archive, keep)
    return ranked_matches(match_runs(runs, keys), keys).select("run_id", "rank", "_post.*")
