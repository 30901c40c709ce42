"""Parquet tables addressed by path: scans with declared schemas and the writers.

All writers leave commit and file layout to Spark's file committer. Partitioned
writers first deal rows out in equal ranges of the partition columns, so every
task writes its share of the folders, a hot tag-day is split over several tasks
and a rare one lies in one or two files. Ranges of equally many rows hold very
different numbers of files, so there are several for each shuffle partition and
cores that are done early take the next one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.schemas import DAILY_COLUMNS, DAILY_PARTITIONS, POST, POST_COLUMNS, SILVER_PARTITIONS

RANGES_PER_SHUFFLE_PARTITION = 8


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a flat Parquet table, with a declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, with_files: bool = False) -> DataFrame:
    """Scan a partitioned Parquet table and restore the declared column order.

    Partition values are recovered from directory names and typed by the
    declared schema, so a tag such as ``007`` stays the text ``007``. With
    ``with_files`` each row also tells its ``file_path`` and ``file_size``.
    """
    stored = spark.read.schema(schema).parquet(path)
    files = ["_metadata.file_path", "_metadata.file_size"] if with_files else []
    return stored.select(*[_tag_of_folder().alias(c) if c == "search_tag" else c for c in schema.fieldNames()], *files)


# Spark gives an empty partition value the folder of NULL. An empty tag is therefore stored as one
# backslash, and a tag that begins with a backslash gets another one in front.
def _folder_of_tag() -> Column:
    tag = F.col("search_tag")
    return F.when((tag == "") | tag.startswith("\\"), F.concat(F.lit("\\"), tag)).otherwise(tag)


def _tag_of_folder() -> Column:
    tag = F.col("search_tag")
    return F.when(tag.startswith("\\"), F.substring(tag, 2, 2**31 - 1)).otherwise(tag)


def append_or_create(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append to a table, creating it on first use. Duplicates are kept.

    Errors propagate: a failed append never falls back to an overwrite, so
    earlier rows stay intact.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole flat table."""
    df.write.mode("overwrite").parquet(path)


def overwrite_sorted(df: DataFrame, path: str, *sort_cols) -> None:
    """Replace a flat table whose files hold the rows in the given order.

    A global sort range-partitions the rows; file ``part-00000`` holds the
    first range, so reading the files in name order gives the sorted table.
    """
    df.orderBy(*sort_cols).write.mode("overwrite").parquet(path)


def write_posts_partitioned(posts: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write silver partitioned by tag, year, month and day.

    With ``dynamic`` only the partitions present in ``posts`` are replaced;
    otherwise the whole table is. Each row is stored once, with no flat copy
    at the table root.
    """
    _write_partitioned(posts.select(*POST_COLUMNS), path, SILVER_PARTITIONS, ["post_id"], dynamic)


def write_daily_partitioned(daily: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write the daily engagement table partitioned by tag and year."""
    _write_partitioned(daily.select(*DAILY_COLUMNS), path, DAILY_PARTITIONS, ["month", "day"], dynamic)


def append_posts_partitioned(posts: DataFrame, path: str) -> None:
    """Add rows to silver's partitions, as new files beside those that are there."""
    posts.select(*POST_COLUMNS).withColumn("search_tag", _folder_of_tag()).write.mode("append").partitionBy(*SILVER_PARTITIONS).parquet(path)


def rewrite_posts_partitions(posts: DataFrame, path: str, files: str) -> None:
    """Replace the partitions present in ``posts``, each by as many files as its column ``files`` says, or fewer."""
    share = F.pmod(F.xxhash64(*[F.col(c) for c in POST_COLUMNS]), F.col(files))
    tasks = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a stated number keeps a share in one task
    dealt = posts.withColumn("search_tag", _folder_of_tag()).repartition(tasks, *SILVER_PARTITIONS, share)
    dealt.select(*POST_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SILVER_PARTITIONS).parquet(path)


def empty_posts_partitions(stored: DataFrame) -> None:
    """Overwrite each partition that holds a row of ``stored``, which tells its ``file_path``, by a file without rows.

    A dynamic overwrite replaces only partitions that get rows, so each of these is a small write of its own.
    """
    file = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    folders = stored.select(F.regexp_replace(file, "/[^/]*$", "").alias("folder")).distinct()
    columns = [f for f in POST.fields if f.name not in SILVER_PARTITIONS]
    nothing = stored.sparkSession.createDataFrame([], T.StructType(columns)).coalesce(1)
    with ThreadPoolExecutor(8) as writes:
        for done in [writes.submit(nothing.write.mode("overwrite").parquet, row["folder"]) for row in folders.toLocalIterator()]:
            done.result()


def _write_partitioned(df: DataFrame, path: str, partitions: list[str], then: list[str], dynamic: bool) -> None:
    # A stated number of ranges keeps adaptive execution from merging them by size: the cost lies in the files.
    tasks = RANGES_PER_SHUFFLE_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced = df.withColumn("search_tag", _folder_of_tag()).repartitionByRange(tasks, *partitions, *then)
    (
        balanced.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in ((err.getCondition() or "") + str(err))


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Scan a flat table, or return no rows of ``schema`` if nothing was written yet.

    Only a missing path counts as empty; any other read error propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        return spark.createDataFrame([], schema)


def read_partitioned_or_empty(spark: SparkSession, path: str, schema: T.StructType, with_files: bool = False) -> DataFrame:
    """Like :func:`read_partitioned`, or no rows of ``schema`` if nothing was written yet."""
    try:
        return read_partitioned(spark, path, schema, with_files)
    except AnalysisException as err:
        if not _missing(err):
            raise
        if with_files:
            schema = T.StructType([*schema.fields, T.StructField("file_path", T.StringType()), T.StructField("file_size", T.LongType())])
        return spark.createDataFrame([], schema)
