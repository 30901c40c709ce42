"""Continuous ingest: landed lines arriving as a stream into bronze and the ingest log.

Each micro-batch is written by ``foreachBatch`` into its own attempt folder
of the bronze table, ``bronze_posts/ingest_attempt=stream-<query>-<batch>/``
(the query's id is kept in its checkpoint, so no two streams share one), with an overwrite of exactly that folder. Structured Streaming replays an
unfinished batch with the same rows after a restart, so a replay rewrites the
same folder and no line is lost or stored twice. After the folder is
written, the batch appends a commit row; bronze readers see only committed
attempts.

A run's log row is appended once all of its lines are in, which the lines themselves cannot tell (a
run's last lines may arrive in any later batch). Each batch therefore records per-run progress (lines
seen, bronze rows written), and after its commit :func:`log_complete_runs` logs the runs whose lines add
up to the control total of their landed file. Where no control totals exist, :func:`close_landing` logs
all runs once their landing is closed. Either way log and bronze agree, and no run is logged twice.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlake.functions import is_blank
from postlake.operators.bronze import ingest_log_rows, lines_to_bronze
from postlake.operators.search import accepted_runs
from postlake.plans import ingest
from postlake.schemas import LANDING_LINE
from postlake.sources.parquet import append_or_create, read_table_or_empty

PROGRESS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("max_line_no", T.LongType()),
        T.StructField("ingest_attempt", T.StringType()),
    ]
)


def progress_path(out: str) -> str:
    return f"{out}/stream_progress"


def ingest_batch(spark: SparkSession, batch: DataFrame, runs: DataFrame, out: str, attempt: str) -> None:
    """Write one micro-batch of landing lines: bronze folder, progress, commit, then log rows."""
    accepted = accepted_runs(runs).select("run_id", "search_tag")
    lines = batch.select("run_id", "line_no", "line").join(accepted, "run_id", "inner").persist()
    try:
        rows = lines_to_bronze(lines, keep=["run_id"]).withColumnRenamed("run_id", "ingest_run_id")
        rows.write.mode("overwrite").parquet(f"{ingest.bronze_path(out)}/ingest_attempt={attempt}")
        progress = lines.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~is_blank("line")).alias("rows"),
            F.max("line_no").cast("bigint").alias("max_line_no"),
        ).withColumn("ingest_attempt", F.lit(attempt))
        append_or_create(progress.coalesce(1), progress_path(out))
    finally:
        lines.unpersist()
    ingest.commit_attempt(spark, out, attempt)


def _committed_progress(spark: SparkSession, out: str) -> DataFrame:
    """Per run: lines and bronze rows over committed batches.

    A replayed batch writes the same progress rows again under the same
    attempt; they are counted once.
    """
    progress = read_table_or_empty(spark, progress_path(out), PROGRESS).dropDuplicates(["run_id", "ingest_attempt"])
    committed = read_table_or_empty(spark, ingest.commits_path(out), ingest.COMMITS).distinct()
    return (
        progress.join(committed, "ingest_attempt", "left_semi")
        .groupBy("run_id")
        .agg(F.sum("lines").alias("lines"), F.sum("rows").alias("row_count"))
    )


def _log_runs(spark: SparkSession, runs: DataFrame, out: str) -> None:
    """Log the given runs with their committed bronze rows, but those that have a log row."""
    pending = runs.join(ingest.read_log(spark, out).select("run_id"), "run_id", "left_anti")
    log = ingest_log_rows(pending, _committed_progress(spark, out).select("run_id", "row_count")).withColumn("ingest_attempt", F.lit("stream"))
    log = log.select(*ingest.STORED_LOG.fieldNames()).checkpoint(eager=True)
    if not log.isEmpty():
        ingest.commit_log_rows(log, out)


def log_complete_runs(spark: SparkSession, runs: DataFrame, files: DataFrame, out: str) -> None:
    """Log every accepted run of which as many lines have arrived as its landed file has, blank ones included.

    ``files`` holds ``run_id`` and ``line_count``. A run that landed nothing is complete at once.
    """
    arrived = _committed_progress(spark, out).select("run_id", "lines")
    counted = files.select("run_id", "line_count").join(arrived, "run_id", "left")
    complete = counted.where(F.coalesce("lines", F.lit(0)) >= F.col("line_count"))
    _log_runs(spark, accepted_runs(runs).join(complete, "run_id", "left_semi"), out)


def close_landing(spark: SparkSession, runs: DataFrame, out: str) -> None:
    """Log every accepted run of ``runs`` that is not logged yet, once its lines are all in.

    The row count is the run's committed bronze rows (0 if it landed nothing).
    """
    _log_runs(spark, accepted_runs(runs), out)


def start_landing_stream(
    spark: SparkSession,
    source: str,
    runs: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
    landing_files: DataFrame | None = None,
) -> StreamingQuery:
    """Start ingesting Parquet files of landing lines under ``source`` into bronze.

    With the control totals in ``landing_files``, runs are logged as they become complete.

    Progress lives in ``checkpoint``; restarting with the same checkpoint
    resumes after the last committed batch. ``runs`` is the static run table.
    """
    if landing_files is not None:  # runs without lines, and those whose batch was stopped before it logged them
        log_complete_runs(spark, runs, landing_files, out)
    stream = (
        spark.readStream.schema(LANDING_LINE)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )

    started: Future[str] = Future()  # the query's id, which only the started query tells

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, runs, out, f"stream-{started.result()}-{batch_id}")
        if landing_files is not None:
            log_complete_runs(spark, runs, landing_files, out)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    started.set_result(query.id)
    return query
