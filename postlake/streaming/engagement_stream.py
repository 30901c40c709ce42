"""Continuous aggregates over bronze rows arriving as a stream.

Exact duplicates may arrive in any later batch, so distinct rows are kept by
``dropDuplicates`` over all 17 columns with no watermark: the state store
remembers every row seen, in the query's checkpoint, and a late copy is
never counted again, however late. The aggregates downstream of it are
kept in the same checkpointed state, so a restart resumes without double
counting. At large scale, run with the RocksDB state store provider so
that this state lives on local disk rather than the executor heap.

Each micro-batch publishes the complete current result to a result folder
named by its batch id and then records that folder as current, so readers
never see a half-written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.engagement import leaderboard_order
from postlake.operators.silver import daily_engagement
from postlake.schemas import POST, POST_COLUMNS
from postlake.sources.parquet import append_or_create, read_table_or_empty

CURRENT = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])
LEADERBOARD = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("search_tag", T.StringType()),
        T.StructField("post_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
    ]
)


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Bronze rows seen for the first time, over all 17 columns, with state but no watermark."""
    return stream.select(*POST_COLUMNS).dropDuplicates()


def tag_totals_stream(distinct: DataFrame) -> DataFrame:
    """Per typed tag over distinct rows: rows, retweet sum and like sum."""
    return distinct.groupBy("search_tag").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum("retweet_count").cast("bigint").alias("retweet_count"),
        F.sum("like_count").cast("bigint").alias("like_count"),
    )


def leaderboard_of(totals: DataFrame, k: int = 20) -> DataFrame:
    """Rank tag totals by likes (NULL last), ties by tag; the first ``k`` with positions."""
    from postlake.operators.ranking import first_n

    ranked = first_n(totals, leaderboard_order(), k, "position")
    return ranked.select(F.col("position").cast("int"), "search_tag", "post_count", "retweet_count", "like_count")


def _publisher(spark: SparkSession, result: str, shape=None):
    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{result}/batch={batch_id}"
        (shape(batch) if shape else batch).write.mode("overwrite").parquet(path)
        append_or_create(
            spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(path).alias("path")),
            f"{result}/_current",
        )

    return publish


def read_result(spark: SparkSession, result: str, schema: T.StructType) -> DataFrame:
    """The latest published result under ``result``.

    Results are stored as ``batch=<id>`` partitions; the partition filter on
    the latest recorded batch id prunes every older one.
    """
    current = read_table_or_empty(spark, f"{result}/_current", CURRENT)
    latest = current.agg(F.max("batch_id")).scalar()
    published = read_table_or_empty(
        spark, result, T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    )
    return published.where(F.col("batch") == latest).select(*schema.fieldNames())


def _start(aggregated: DataFrame, publish, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def bronze_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Bronze rows from Parquet files arriving under ``source``, with the declared schema."""
    return spark.readStream.schema(POST).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def start_daily_engagement_stream(
    spark: SparkSession, source: str, result: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily engagement table of distinct bronze rows current under ``result``."""
    daily = daily_engagement(distinct_rows(bronze_stream(spark, source, files_per_batch)))
    return _start(daily, _publisher(spark, result), checkpoint, available_now)


def start_tag_leaderboard_stream(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    k: int = 20,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the top-``k`` tag leaderboard of distinct bronze rows current under ``result``."""
    totals = tag_totals_stream(distinct_rows(bronze_stream(spark, source, files_per_batch)))
    return _start(totals, _publisher(spark, result, lambda b: leaderboard_of(b, k)), checkpoint, available_now)
