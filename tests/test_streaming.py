"""Stream batches: a replayed micro-batch changes nothing, and late duplicates are not counted again."""

from __future__ import annotations

import datetime as dt
import json
from postlake.schemas import FETCH_RUN, LANDING_LINE, POST
from postlake.streaming import engagement_stream


def _runs(spark):
    return spark.createDataFrame(
        [(1, "alpha", "2024-12-01", "2025-01-01", "pt", None, "search", dt.datetime(2025, 1, 1)),
         (2, "beta", "2024-12-01", None, None, None, "feed", dt.datetime(2025, 1, 1)),
         (3, "#bad", "2024-12-01", None, None, None, "feed", dt.datetime(2025, 1, 1))],
        FETCH_RUN,
    )


def _lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_LINE)


def test_late_duplicates_are_counted_once(spark, work):
    def post(pid, likes):
        return (2024, 12, 1, "alpha", pid, 0, likes, "pt", "App", "x", "2024-12-01T10:00:00+00:00", ["a"], None, "U", "u", 1, 1)

    source, result, checkpoint = f"{work}/source", f"{work}/result", f"{work}/checkpoint"
    spark.createDataFrame([post(1, 5), post(2, 7)], POST).coalesce(1).write.mode("append").parquet(source)
    engagement_stream.start_daily_engagement_stream(spark, source, result, checkpoint).awaitTermination()
    spark.createDataFrame([post(1, 5), post(3, 1)], POST).coalesce(1).write.mode("append").parquet(source)
    engagement_stream.start_daily_engagement_stream(spark, source, result, checkpoint).awaitTermination()
    from postlake.schemas import DAILY_ENGAGEMENT

    rows = [tuple(r) for r in engagement_stream.read_result(spark, result, DAILY_ENGAGEMENT).collect()]
    assert rows == [("alpha", 2024, 12, 1, 3, 0, 13)]
