"""What the searches so far have covered of each hashtag's days, and how long posts keep changing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import post_instant
from postlake.operators.search import accepted_runs, archive_keys, match_runs, ranked_matches
from postlake.schemas import RAW_POST
from postlake.sources.jsonl import parse_objects


def _search_windows(runs: DataFrame) -> DataFrame:
    """Accepted search runs with a window of valid days."""
    since, until = (F.try_to_date(c, "yyyy-MM-dd") for c in ("since_date", "until_date"))
    return accepted_runs(runs).where((F.col("mode") == "search") & (since < until)).withColumns({"_since": since, "_until": until, "_tag": F.lower("search_tag")})


def _one_run_for_each_search(windows: DataFrame) -> DataFrame:
    """Runs of the same search cover the same days, so one of them stands for all.

    A popular hashtag gains runs as well as posts, but its different windows are bounded by its days.
    """
    same = ["_tag", "lang", "_since", "_until", "max_rows", "mode"]
    one = windows.groupBy(*same).agg(F.min("run_id").alias("run_id"), F.min("since_date").alias("since_date"), F.min("until_date").alias("until_date"))
    return one.withColumn("search_tag", F.col("_tag"))


def _cut_off_days(runs: DataFrame, archive: DataFrame) -> DataFrame:
    """(``run_id``, ``_day``) where a run's row cap dropped at least one of the day's matches."""
    capped = runs.where(F.col("max_rows") > 0)
    keys = archive_keys(capped, archive, keep=["id"])
    found = match_runs(capped, keys)
    matched = found.groupBy("run_id", "_day").agg(F.sum("_matched").alias("_matched"))
    kept = ranked_matches(found, keys).groupBy("run_id", "_day").agg(F.count(F.lit(1)).alias("_kept"))
    return matched.join(kept, ["run_id", "_day"], "left").where(F.coalesce("_kept", F.lit(0)) < F.col("_matched")).select("run_id", "_day")


def missing_search_windows(runs: DataFrame, archive: DataFrame) -> DataFrame:
    """Days that no search has fetched in full, as windows to search again.

    A run covers the days of its window but those on which its cap dropped a post. Tags are compared
    lower-cased. A tag's days reach from its first run's window to its last one's. Returns a row per
    longest stretch of missing days: ``search_tag``, ``since_date``, ``until_date`` (exclusive), ``days``.
    """
    windows = _one_run_for_each_search(_search_windows(runs))

    def days(since: str, until: str):
        return F.explode(F.sequence(F.col(since), F.date_sub(F.col(until), 1))).alias("_day")

    covered = windows.select("run_id", "_tag", days("_since", "_until")).join(_cut_off_days(windows, archive), ["run_id", "_day"], "left_anti")
    spans = windows.groupBy("_tag").agg(F.min("_since").alias("_since"), F.max("_until").alias("_until"))
    missing = spans.select("_tag", days("_since", "_until")).join(covered, ["_tag", "_day"], "left_anti")
    # days in a row differ from their numbers by the same amount
    stretch = F.date_sub("_day", F.row_number().over(Window.partitionBy("_tag").orderBy("_day")))
    return (
        missing.withColumn("_stretch", stretch)
        .groupBy("_tag", "_stretch")
        .agg(F.min("_day").alias("since_date"), F.date_add(F.max("_day"), 1).alias("until_date"), F.count(F.lit(1)).cast("int").alias("days"))
        .select(F.col("_tag").alias("search_tag"), "since_date", "until_date", "days")
    )


def _observed_likes(runs: DataFrame, lines: DataFrame, keep: list[str]) -> DataFrame:
    """Landed lines with an id and a like count, as ``id``, ``likeCount``, ``_posted`` and their run's ``run_at``."""
    fields = T.StructType([f for f in RAW_POST.fields if f.name in ("id", "date", "likeCount")])
    seen = parse_objects(lines, fields, keep=["run_id", *keep]).select("run_id", *keep, "object.*").withColumn("_posted", post_instant("date"))
    return seen.where(F.col("id").isNotNull() & F.col("likeCount").isNotNull()).join(runs.select("run_id", "run_at"), "run_id")


def likes_by_post_age(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """How much of their highest like count posts had at each age in whole days.

    Every landed line observes its post at the time of its run. Posts seen at one age only tell
    nothing, nor do those without likes. Returns ``age_days``, ``posts`` and ``mean_peak_share``.
    """
    aged = (
        _observed_likes(runs, lines, keep=[])
        .where(F.col("run_at") >= F.col("_posted"))
        .select("id", "likeCount", F.floor((F.unix_micros("run_at") - F.unix_micros("_posted")) / F.lit(86_400_000_000)).cast("int").alias("age_days"))
    )
    by_age = aged.groupBy("id", "age_days").agg(F.max("likeCount").alias("_likes"))
    post = Window.partitionBy("id")  # a row for each age at which it was seen
    compared = by_age.withColumns({"_peak": F.max("_likes").over(post), "_ages": F.count(F.lit(1)).over(post)}).where("_peak > 0 AND _ages > 1")
    return compared.groupBy("age_days").agg(F.count(F.lit(1)).alias("posts"), F.avg(F.col("_likes") / F.col("_peak")).alias("mean_peak_share"))


_DAY = 86_400_000_000  # microseconds


def likes_gained_by_day(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """On which UTC days each searched tag's posts gained their likes, and how many posts could.

    A post starts without likes when it is written, and every landed line observes it at the time of
    its run. The change between two observations is spread evenly over the time between them. Instead
    of a row for every post and day, only the days on which a post's pace changes are kept and added
    up by tag, so a post watched for years costs no more than one watched for a week.
    """
    post = Window.partitionBy("search_tag", "id")
    seen = (
        _observed_likes(runs, lines, keep=["search_tag"])
        .where(F.col("_posted").isNotNull())
        .groupBy("search_tag", "id", F.unix_micros("run_at").alias("_at"))
        .agg(F.max("likeCount").alias("_likes"), F.min(F.unix_micros("_posted")).alias("_posted"))
        .withColumn("_posted", F.min("_posted").over(post))
        .where("_at > _posted")
    )
    in_time = post.orderBy("_at")
    spans = seen.select(
        "search_tag",
        F.coalesce(F.lag("_at").over(in_time), "_posted").alias("_from"),
        F.col("_at").alias("_to"),
        (F.col("_likes") - F.coalesce(F.lag("_likes").over(in_time), F.lit(0))).cast("double").alias("_gain"),
        F.lag("_at").over(in_time).isNull().cast("int").alias("_opens"),
        F.lead("_at").over(in_time).isNull().cast("int").alias("_closes"),
    ).withColumns({"_first": F.floor(F.col("_from") / _DAY), "_last": F.floor((F.col("_to") - 1) / _DAY)})

    def share(micros: Column) -> Column:
        return F.col("_gain") * micros / (F.col("_to") - F.col("_from"))

    def step(day: Column, once: Column, pace: Column, posts: Column) -> Column:
        # the pace is a decimal, so that what one day adds another takes away exactly
        return F.struct(day.alias("_day"), once.alias("_once"), pace.cast("decimal(38,12)").alias("_pace"), posts.alias("_posts"))

    first, last, none = F.col("_first"), F.col("_last"), F.lit(0)
    on_first = share(F.least("_to", (first + 1) * _DAY) - F.col("_from"))
    on_last = F.when(last > first, share(F.col("_to") - last * _DAY)).otherwise(0.0)
    pace = F.when(last > first, share(F.lit(_DAY))).otherwise(0.0)
    steps = F.array(
        step(first, on_first, none, F.col("_opens")),
        step(first + 1, F.lit(0.0), pace, none),
        step(last, on_last, -pace, none),
        step(last + 1, F.lit(0.0), none, -F.col("_closes")),
    )
    daily = spans.select("search_tag", F.inline(steps)).groupBy("search_tag", "_day").agg(F.sum("_once").alias("_once"), F.sum("_pace").alias("_pace"), F.sum("_posts").alias("_posts"))
    by_day = Window.partitionBy("search_tag").orderBy("_day")  # a row per day
    levels = daily.select(
        "search_tag", "_day", "_once", F.sum("_pace").over(by_day).alias("_pace"), F.sum("_posts").over(by_day).alias("posts"), F.lead("_day").over(by_day).alias("_next")
    ).where("posts > 0")
    days = levels.select("*", F.explode(F.sequence("_day", F.col("_next") - 1)).alias("_on"))
    gained = F.col("_pace").cast("double") + F.when(F.col("_on") == F.col("_day"), F.col("_once")).otherwise(0.0)
    return days.select("search_tag", F.date_from_unix_date(F.col("_on").cast("int")).alias("day"), gained.alias("likes_gained"), "posts")
