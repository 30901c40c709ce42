"""Named reports over a lake folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the input tables (``fetch_runs``, ``landing_lines``,
``post_archive``, ``bronze_posts``). Reports that describe silver derive it
from ``bronze_posts`` with the exact de-duplication of
:func:`postlake.operators.silver.dedupe_posts`; a caller holding stored
silver can call the operators directly instead.

Nested values (the hashtag array, the author struct) stay typed in reports
that return archive rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import (
    archive as ops_archive,
    bronze as ops_bronze,
    coverage,
    engagement,
    gold,
    graph,
    hashtags,
    influence,
    learning,
    posts,
    quality,
    search,
    silver as ops_silver,
    similarity,
    sketches,
)
from postlake.sources import lake

# Parameters of the standard searches: the hot tag, a December window, and a
# capped, newest-first result, as a scheduled run would pass them.
SEARCH_TAG = "marolada"
SEARCH_LANG = "pt"
WINDOW_SINCE = "2024-12-01"
WINDOW_UNTIL = "2025-01-01"
TRAILING_RUN_DATE = "2025-01-15"
TRAILING_DAYS = 30
FEED_SINCE = "2025-03-01"
MAX_ROWS = 1000


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return ops_silver.dedupe_posts(lake.bronze_posts(spark, root))


# Archive searches


def filter_hashtag(spark: SparkSession, root: str, tag: str = SEARCH_TAG) -> DataFrame:
    """Archive posts carrying ``tag`` as a whole hashtag, ignoring case."""
    return search.filter_hashtag(lake.post_archive(spark, root), tag)


def filter_language(spark: SparkSession, root: str, lang: str = SEARCH_LANG) -> DataFrame:
    """Archive posts written in ``lang``."""
    return search.filter_language(lake.post_archive(spark, root), lang)


def filter_date_range(
    spark: SparkSession, root: str, since: str = WINDOW_SINCE, until: str | None = WINDOW_UNTIL
) -> DataFrame:
    """Archive posts whose local day is in ``[since, until)``."""
    return search.filter_date_range(lake.post_archive(spark, root), since, until)


def filter_trailing_days(
    spark: SparkSession, root: str, run_date: str = TRAILING_RUN_DATE, days: int = TRAILING_DAYS
) -> DataFrame:
    """Archive posts from the ``days`` days before ``run_date``."""
    return search.filter_trailing_days(lake.post_archive(spark, root), run_date, days)


def cap_results(spark: SparkSession, root: str, max_rows: int | None = MAX_ROWS) -> DataFrame:
    """The newest ``max_rows`` archive rows, ranked."""
    return search.cap_results(lake.post_archive(spark, root), max_rows)


def search_posts(
    spark: SparkSession,
    root: str,
    tag: str = SEARCH_TAG,
    since: str = WINDOW_SINCE,
    until: str | None = WINDOW_UNTIL,
    max_rows: int | None = MAX_ROWS,
    lang: str | None = SEARCH_LANG,
) -> DataFrame:
    """The full search over the archive, ranked newest first."""
    return search.search_posts(lake.post_archive(spark, root), tag, since, until, max_rows, lang)


def hashtag_feed(
    spark: SparkSession, root: str, tag: str = SEARCH_TAG, since: str = FEED_SINCE, max_rows: int | None = None
) -> DataFrame:
    """Second fetch mode over the archive: tag since a day, any language."""
    return search.hashtag_feed(lake.post_archive(spark, root), tag, since, max_rows)


def search_runs_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted fetch run's search over the archive, in one job."""
    runs = search.accepted_runs(lake.fetch_runs(spark, root))
    return search.search_runs(runs, lake.post_archive(spark, root), keep=["id", "date", "likeCount"])


def validate_fetch_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that must be rejected, with the first failed check."""
    return quality.validate_fetch_runs(lake.fetch_runs(spark, root))


# Landing and bronze checks


def read_posts_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines parsed into typed raw posts, malformed lines flagged."""
    from postlake.sources.jsonl import parse_post_lines

    return parse_post_lines(lake.landing_lines(spark, root), "line", keep=["run_id", "line_no"])


def landing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: how clean its landed lines are."""
    return quality.landing_quality_report(lake.fetch_runs(spark, root), lake.landing_lines(spark, root))


def run_coverage_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag: runs, re-runs, span asked for and lines landed."""
    return quality.run_coverage_by_tag(lake.fetch_runs(spark, root), lake.landing_lines(spark, root))


def bronze_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stored tag: missing fields and exact repeats in bronze."""
    return quality.bronze_quality_report(lake.bronze_posts(spark, root))


def distinct_search_tags(spark: SparkSession, root: str) -> DataFrame:
    """The search tags present in bronze."""
    return ops_bronze.distinct_search_tags(lake.bronze_posts(spark, root))


def posts_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows per tag, before de-duplication."""
    return ops_bronze.posts_per_tag(lake.bronze_posts(spark, root))


def tag_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Search tags stored under several spellings."""
    return quality.tag_case_variants(lake.bronze_posts(spark, root))


# Silver and engagement


def dedupe_posts(spark: SparkSession, root: str) -> DataFrame:
    """Silver: distinct bronze rows."""
    return _silver(spark, root)


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which tag-day partitions of bronze hold repeated rows and need rewriting."""
    return ops_silver.duplicate_audit(lake.bronze_posts(spark, root))


def daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day: rows, retweets and likes of silver."""
    return ops_silver.daily_engagement(_silver(spark, root))


def monthly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and month: rows, retweets and likes of silver."""
    return ops_silver.monthly_engagement(_silver(spark, root))


def tag_totals(spark: SparkSession, root: str) -> DataFrame:
    """The daily table rolled up per tag."""
    return engagement.tag_totals(ops_silver.daily_engagement(_silver(spark, root)))


def tag_leaderboard(spark: SparkSession, root: str, k: int | None = 20) -> DataFrame:
    """Which searched hashtags earned the most likes: the top ``k``."""
    return engagement.tag_leaderboard(ops_silver.daily_engagement(_silver(spark, root)), k)


def engagement_by_source_family(spark: SparkSession, root: str) -> DataFrame:
    """Posts, retweets and likes per typed tag and client family."""
    return engagement.engagement_by_source_family(_silver(spark, root))


def source_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per raw client label: its family and the silver rows carrying it."""
    return engagement.source_label_variants(_silver(spark, root))


def fact_by_retweet_class(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag and retweet class: rows, likes and likes per counted row."""
    return engagement.fact_by_retweet_class(_silver(spark, root))


def retweet_share_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag: rows, rows retweeted at least once, and their share."""
    return engagement.retweet_share_by_tag(_silver(spark, root))


def language_mix_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag and language: rows and their share of the tag."""
    return engagement.language_mix_by_tag(_silver(spark, root))


def tag_share_of_voice(spark: SparkSession, root: str) -> DataFrame:
    """Per post day and typed tag: rows and their share of the day."""
    return engagement.tag_share_of_voice(_silver(spark, root))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag and local hour: rows and likes."""
    return engagement.hourly_activity(_silver(spark, root))


def daily_engagement_filled(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag, a gap-free daily series of rows and likes from first to last day."""
    return engagement.daily_engagement_filled(_silver(spark, root))


def rolling_7day_likes(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag and observed day: that day's likes and the seven-day total."""
    return engagement.rolling_7day_likes(_silver(spark, root))


def daily_top_tags(spark: SparkSession, root: str) -> DataFrame:
    """For each post day, the three typed tags with the most likes."""
    return engagement.daily_top_tags(_silver(spark, root))


def weekly_tag_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag and week: likes, the previous week's likes and the change."""
    return engagement.weekly_tag_growth(_silver(spark, root))


# Gold, computed without storing


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension of silver: each observed day with its parts."""
    return gold.dim_date(_silver(spark, root))


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension of silver, sorted by username and display name."""
    return gold.sorted_users(gold.dim_user(_silver(spark, root)))


def dim_source(spark: SparkSession, root: str) -> DataFrame:
    """The client dimension of silver, sorted by label."""
    return gold.sorted_sources(gold.dim_source(_silver(spark, root)))


def user_peaks(spark: SparkSession, root: str) -> DataFrame:
    """One row per username: display names and peak counts over all of them."""
    return gold.user_peaks(_silver(spark, root))


def fact_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with the author's peak followers and the client family."""
    return gold.fact_enriched(_silver(spark, root))


# Posts, authors and hashtags


def post_peak_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per post: observations, typed tags, peak counts and first day."""
    return posts.post_peak_engagement(_silver(spark, root))


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Posts fetched again under the same tag with a different like count."""
    return posts.refetch_changes(_silver(spark, root))


def cross_tag_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts fetched under more than one typed tag."""
    return posts.cross_tag_posts(lake.bronze_posts(spark, root))


def top_posts_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag, the ten posts with the highest peak likes."""
    return posts.top_posts_by_tag(lake.bronze_posts(spark, root))


def top_users_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag, the ten authors with the most likes."""
    return posts.top_users_by_tag(_silver(spark, root))


def tag_author_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per typed tag: authors, likes and the share of likes earned by its top author."""
    return posts.tag_author_concentration(_silver(spark, root))


def user_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per author: posts, first and last day, active days and typed tags."""
    return posts.user_activity_span(lake.bronze_posts(spark, root))


def user_renames(spark: SparkSession, root: str) -> DataFrame:
    """Authors seen under more than one display name."""
    return posts.user_renames(lake.bronze_posts(spark, root))


def user_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Per author and display name: first and last day seen, posts and rows."""
    return posts.user_name_history(lake.bronze_posts(spark, root))


def hashtag_daily_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag and day: distinct posts mentioning it."""
    return hashtags.hashtag_daily_mentions(lake.bronze_posts(spark, root))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of hashtags: distinct posts carrying both."""
    return hashtags.hashtag_cooccurrence(lake.bronze_posts(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags on at least 1% of distinct posts, with their post counts."""
    return hashtags.approx_top_hashtags(lake.bronze_posts(spark, root))


def hashtag_components(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag: its co-occurrence cluster (smallest member) and the cluster size."""
    return graph.hashtag_components(lake.bronze_posts(spark, root))


def near_duplicate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of posts whose word sets are at least 90% alike, with exact similarity."""
    return similarity.near_duplicate_posts(lake.bronze_posts(spark, root))


def approx_distinct_users_per_tag_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per typed tag and day."""
    return sketches.approx_distinct_users_per_tag_day(lake.bronze_posts(spark, root))


def approx_like_quantiles_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per typed tag."""
    return sketches.approx_like_quantiles_by_tag(_silver(spark, root))


# Archive


def archive_peak_posts(spark: SparkSession, root: str) -> DataFrame:
    """Per archived post: rows stored, distinct versions and peak engagement."""
    return ops_archive.archive_peak_posts(lake.post_archive(spark, root))


def conversation_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per conversation: distinct posts, replies and summed peak likes."""
    return ops_archive.conversation_engagement(lake.post_archive(spark, root))


def reply_thread_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per archived post: the root of its reply chain and its depth."""
    return graph.reply_thread_depth(lake.post_archive(spark, root))


# Learned


def retweet_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability of being retweeted for held-out labelled silver rows."""
    return learning.retweet_classifier(_silver(spark, root))


def language_inference(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of held-out and unlabelled archive posts."""
    return learning.language_inference(lake.post_archive(spark, root))


def plan_backfill_searches(spark: SparkSession, root: str) -> DataFrame:
    """Windows of days that no search has fetched in full, per lower-cased tag."""
    return coverage.missing_search_windows(lake.fetch_runs(spark, root), lake.post_archive(spark, root))


def likes_by_post_age(spark: SparkSession, root: str) -> DataFrame:
    """The share of their highest like count that posts had at each age in days."""
    return coverage.likes_by_post_age(lake.fetch_runs(spark, root), lake.landing_lines(spark, root))


def tag_word_cloud(spark: SparkSession, root: str) -> DataFrame:
    """The thirty words that set each searched tag's posts apart, with weights."""
    return hashtags.tag_word_cloud(lake.bronze_posts(spark, root))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Authors by the replies they draw, where replies of influential authors weigh more."""
    return influence.author_influence(lake.post_archive(spark, root))


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a hashtag has at least ten posts and three times its usual number."""
    return hashtags.hashtag_bursts(lake.bronze_posts(spark, root))


def hashtag_lift(spark: SparkSession, root: str) -> DataFrame:
    """Whether posts with a hashtag earn more likes than other posts by the same authors."""
    return hashtags.hashtag_lift(lake.bronze_posts(spark, root))


def likes_gained_by_day(spark: SparkSession, root: str) -> DataFrame:
    """On which days each searched tag's posts gained their likes."""
    return coverage.likes_gained_by_day(lake.fetch_runs(spark, root), lake.landing_lines(spark, root))
