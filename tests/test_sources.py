"""Scans and sinks: landing round trips, empty tables and SQL over named frames."""

from __future__ import annotations

import datetime as dt

from postlake.operators.search import search_runs
from postlake.schemas import ARCHIVE_POST, FETCH_RUN, POST
from postlake.sources import read_table_or_empty, sql_over_views


def _archive(spark):
    rows = [
        (i, f"2024-12-0{i}T10:00:00-03:00", f"olá\\n {i} 👏", "pt", ["marolada", None], None, 1, i, 0, i, None, None, ("ana", "Ana", None, 3, 4))
        for i in range(1, 6)
    ]
    return spark.createDataFrame(rows, ARCHIVE_POST)


def _runs(spark, rows):
    return spark.createDataFrame(rows, FETCH_RUN)


def test_search_runs_ranks_within_each_run(spark):
    runs = _runs(
        spark,
        [
            (1, "marolada", "2024-12-01", "2025-01-01", "pt", 2, "search", dt.datetime(2025, 1, 1)),
            (2, "MAROLADA", "2024-12-03", None, None, 0, "feed", dt.datetime(2025, 1, 1)),
            (3, "marolada", "2024-12-05", "2024-12-01", "pt", None, "search", dt.datetime(2025, 1, 1)),
        ],
    )
    got = sorted((r.run_id, r["rank"], r.id) for r in search_runs(runs, _archive(spark)).collect())
    assert got == [(1, 1, 5), (1, 2, 4), (2, 1, 5), (2, 2, 4), (2, 3, 3)]


def test_missing_table_reads_as_empty(spark, work):
    df = read_table_or_empty(spark, f"{work}/nothing", POST)
    assert df.count() == 0 and df.schema == POST


def test_sql_over_named_frames(spark):
    a = spark.createDataFrame([(1,), (2,)], "x INT")
    assert sql_over_views(spark, "SELECT sum(x) AS s FROM {a}", a=a).first().s == 3


def reports_leaderboard_rows(spark, root):
    from postlake.plans import reports

    return reports.tag_leaderboard(spark, root).count()
