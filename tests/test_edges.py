"""Edge cases of the ingest, search and refine semantics, on small invented rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from postlake.functions import run_stamp
from postlake.operators import engagement, search
from postlake.operators.silver import daily_engagement, dedupe_posts
from postlake.schemas import ARCHIVE_POST, FETCH_RUN, POST


def _runs(spark, *rows):
    return spark.createDataFrame(
        [(rid, tag, "2024-12-01", "2025-01-01", "pt", None, "search", dt.datetime(2025, 1, 1, 10, rid)) for rid, tag in rows],
        FETCH_RUN,
    )


def _archive(spark, rows):
    """Archive rows from (id, date, lang, hashtags, likes) tuples; other fields made up."""
    full = [
        (i, d, f"post {i}", lang, tags, 0, 0, likes, 0, i, None, "Twitter Web App", ("u", "U", None, 1, 1))
        for i, d, lang, tags, likes in rows
    ]
    return spark.createDataFrame(full, ARCHIVE_POST)


def _post(tag="t", pid=1, likes=1, tags=("a",), date="2024-12-01T10:00:00+00:00", user="u"):
    return (int(date[:4]), int(date[5:7]), int(date[8:10]), tag, pid, 0, likes, "pt", "App", "x", date, list(tags), None, "U", user, 1, 1)


def test_run_stamp_twelve_hour_clock(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 2, 10, 15, 4, 5),), (dt.datetime(2025, 2, 10, 0, 4, 5),)], "t TIMESTAMP"
    )
    assert [r[0] for r in df.select(run_stamp("t")).collect()] == ["2025_02_10-03:04:05_PM", "2025_02_10-12:04:05_AM"]


def test_run_stamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 10, 15, 4, 5, tzinfo=dt.timezone.utc),)], "t TIMESTAMP")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(run_stamp("t")).first()[0] == "2025_02_10-03:04:05_PM"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_cap_keeps_newest_by_instant_then_id(spark):
    archive = _archive(
        spark,
        [
            (1, "2024-12-05T10:00:00+00:00", "pt", ["m"], 1),
            (2, "2024-12-05T09:00:00-03:00", "pt", ["m"], 1),  # 12:00 UTC: newest
            (3, "2024-12-05T10:00:00+00:00", "pt", ["m"], 1),  # ties with 1, larger id first
            (4, "n/a", "pt", ["m"], 1),  # unreadable: last
            (5, "2024-12-04T10:00:00+00:00", "pt", ["m"], 1),
        ],
    )
    top = search.cap_results(archive, 3).orderBy("rank").collect()
    assert [(r.id, r.rank) for r in top] == [(2, 1), (3, 2), (1, 3)]
    everything = search.cap_results(archive, None).orderBy("rank").collect()
    assert [r.id for r in everything] == [2, 3, 1, 5, 4]


def test_window_edges_and_case(spark):
    archive = _archive(
        spark,
        [
            (1, "2024-12-01T00:00:00+00:00", "pt", ["MAROLADA"], 1),  # on since: kept
            (2, "2025-01-01T00:00:00+00:00", "pt", ["marolada"], 1),  # on until: dropped
            (3, "2024-11-30T23:30:00-03:00", "pt", ["marolada"], 1),  # local day before since
            (4, "2024-12-10T00:00:00+00:00", "en", ["marolada"], 1),  # other language
            (5, "2024-12-10T00:00:00+00:00", "pt", ["#marolada", "marolada2"], 1),  # not whole elements
            (6, "2024-12-10T00:00:00+00:00", "pt", None, 1),
            (7, "", "pt", ["marolada"], 1),
        ],
    )
    found = search.search_posts(archive, "Marolada", "2024-12-01", "2025-01-01", None, "pt")
    assert [r.id for r in found.collect()] == [1]
    ranged = search.filter_date_range(archive, "2024-12-01", "2025-01-01")
    assert sorted(r.id for r in ranged.collect()) == [1, 4, 5, 6]


def test_feed_has_no_end_and_any_language(spark):
    archive = _archive(
        spark,
        [(1, "2025-03-01T00:00:00+00:00", None, ["marolada"], 1), (2, "2030-01-01T00:00:00+00:00", "en", ["Marolada"], 1)],
    )
    assert sorted(r.id for r in search.hashtag_feed(archive, "marolada", "2025-03-01").collect()) == [1, 2]


# Lines that are not one JSON object, and values of unexpected types, made up for the tests.
NOT_ONE_OBJECT = ['{"id": 1} trailing', '{"id":10}{"id":11}', '{"id":1},{"id":2}', '{"id":1}]', '{"id":1}}', '{"id":1}] {}', '{"id":1,"id":2}', "{'id':1}", "5", '"x"']


def test_versions_of_a_post_rank_by_their_other_columns(spark):
    from postlake.operators.search import cap_results, search_runs
    from postlake.schemas import ARCHIVE_POST, FETCH_RUN

    def post(likes=1, hashtags=("a",), client="App", user="u"):
        return (1, "2024-12-01T10:00:00+00:00", "x", "pt", list(hashtags), 0, 0, likes, 0, None, None, client, (user, None, None, 9 - likes, 0))

    best_first = [post(2), post(1, ("a", "b"), "B"), post(1, ("a", "b"), "A"), post(1, ("a",), "B", "v"), post(1, ("a",), "B", "u"), post(1, ("a",), None)]
    archive = spark.createDataFrame(best_first[::-1] + best_first[:1], ARCHIVE_POST)
    runs = spark.createDataFrame([(1, "A", "2024-12-01", None, None, None, "feed", None)], FETCH_RUN)
    for found in (cap_results(archive, 100), cap_results(archive, None), search_runs(runs, archive)):
        got = [(r.likeCount, r.hashtags, r.sourceLabel, r.user.username) for r in sorted(found.collect(), key=lambda r: r["rank"])]
        assert got == [(p[7], p[4], p[11], p[12][0]) for p in best_first[:1] + best_first]


def test_leaderboard_ties_and_nulls(spark):
    daily = spark.createDataFrame(
        [("b", 2024, 1, 1, 1, 0, 5), ("a", 2024, 1, 1, 1, 0, 5), ("c", 2024, 1, 1, 1, 0, None), ("d", 2024, 1, 1, 1, 0, 7)],
        "search_tag STRING, year INT, month INT, day INT, post_count BIGINT, retweet_count BIGINT, like_count BIGINT",
    )
    board = [(r.position, r.search_tag) for r in engagement.tag_leaderboard(daily).collect()]
    assert board == [(1, "d"), (2, "a"), (3, "b"), (4, "c")]
    assert [r.position for r in engagement.tag_leaderboard(daily, None).orderBy("position").collect()] == [1, 2, 3, 4]


def test_array_order_matters_for_dedupe(spark):
    bronze = spark.createDataFrame([_post(tags=("a", "b")), _post(tags=("b", "a")), _post(tags=("a", "b"))], POST)
    assert dedupe_posts(bronze).count() == 2
