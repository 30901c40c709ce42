"""Declared schemas of every table the library reads or writes.

Schemas are declared rather than inferred so that an all-NULL field keeps its
type, a numeric search tag such as ``007`` stays text when it is read back from
a partition directory, and a missing JSON key gives NULL instead of a failed
select.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("displayname", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followersCount", T.LongType()),
        T.StructField("friendsCount", T.LongType()),
    ]
)

# The JSON object of one landed line, restricted to the keys the bronze layer keeps.
RAW_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("rawContent", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("retweetCount", T.LongType()),
        T.StructField("likeCount", T.LongType()),
        T.StructField("sourceLabel", T.StringType()),
        T.StructField("user", USER),
    ]
)

# One stored post observation of the searchable archive.
ARCHIVE_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("rawContent", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("replyCount", T.LongType()),
        T.StructField("retweetCount", T.LongType()),
        T.StructField("likeCount", T.LongType()),
        T.StructField("quoteCount", T.LongType()),
        T.StructField("conversationId", T.LongType()),
        T.StructField("inReplyToTweetId", T.LongType()),
        T.StructField("sourceLabel", T.StringType()),
        T.StructField("user", USER),
    ]
)
ARCHIVE_COLUMNS = ARCHIVE_POST.fieldNames()

FETCH_RUN = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("search_tag", T.StringType()),
        T.StructField("since_date", T.StringType()),
        T.StructField("until_date", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("max_rows", T.IntegerType()),
        T.StructField("mode", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
    ]
)

LANDING_LINE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("search_tag", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The control total of one run's landed file.
LANDING_FILE = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("line_count", T.LongType())])

# Bronze and silver share one 17-column layout.
POST = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("search_tag", T.StringType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("like_count", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source_label", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("posted_at_raw", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("location", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
    ]
)
POST_COLUMNS = POST.fieldNames()
SILVER_PARTITIONS = ["search_tag", "year", "month", "day"]

INGEST_LOG = T.StructType(
    [
        T.StructField("search_tag", T.StringType()),
        T.StructField("since_date", T.StringType()),
        T.StructField("until_date", T.StringType()),
        T.StructField("run_stamp", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)
INGEST_LOG_COLUMNS = INGEST_LOG.fieldNames()

DAILY_ENGAGEMENT = T.StructType(
    [
        T.StructField("search_tag", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("post_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
    ]
)
DAILY_COLUMNS = DAILY_ENGAGEMENT.fieldNames()
DAILY_PARTITIONS = ["search_tag", "year"]

DIM_DATE = T.StructType(
    [
        T.StructField("post_day", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

DIM_USER = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
    ]
)

DIM_SOURCE = T.StructType(
    [
        T.StructField("source_label", T.StringType()),
        T.StructField("source_family", T.StringType()),
    ]
)

FACT_POST = T.StructType(
    [
        T.StructField("post_day", T.TimestampNTZType()),
        T.StructField("search_tag", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("source_label", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("like_count", T.IntegerType()),
        T.StructField("post_count", T.IntegerType()),
        T.StructField("retweet_class", T.StringType()),
    ]
)

TAG_TOTALS = T.StructType(
    [
        T.StructField("search_tag", T.StringType()),
        T.StructField("post_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
    ]
)

# The input tables of a lake folder, by table name.
LAKE_TABLES = {
    "fetch_runs": FETCH_RUN,
    "landing_lines": LANDING_LINE,
    "landing_files": LANDING_FILE,
    "post_archive": ARCHIVE_POST,
    "bronze_posts": POST,
}
