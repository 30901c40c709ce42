"""Searches of many runs over a popular hashtag. The posts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from postlake.operators import coverage
from postlake.operators.coverage import missing_search_windows
from postlake.operators.search import archive_keys, match_runs, search_runs
from postlake.schemas import ARCHIVE_POST, FETCH_RUN

LANGS = ["pt", "en", None]


def _instant(i):
    # offsets make local days overlap in time
    return dt.datetime(2024, 12, 1 + i % 4, i % 24, i % 60, tzinfo=dt.timezone(dt.timedelta(hours=i % 5 * 3 - 6)))


def _archive(spark, n):
    posts = [(i, _instant(i).isoformat(), "x", LANGS[i % 3], ["Hot", "hot"], 0, 0, i, 0, i, None, None, None) for i in range(n)]
    return spark.createDataFrame(posts, ARCHIVE_POST)


def _run(i, since, until, lang, cap, mode="search", tag="hot"):
    return (i, tag, since, until, lang, cap, mode, dt.datetime(2025, 1, 1, i % 24))


def test_runs_rank_across_blocks_as_a_plain_sort_does(spark):
    runs = [_run(1, "2024-12-02", "2024-12-04", "pt", None), _run(2, "2024-12-02", None, None, 450, "feed"), _run(3, "2024-12-01", "2024-12-03", "en", 7), _run(4, "2024-12-03", None, None, 0, "feed")]
    expected = set()
    for run, _, since, until, lang, cap, mode, _ in runs:
        hits = [i for i in range(1300) if since <= _instant(i).isoformat()[:10] and (mode == "feed" or (_instant(i).isoformat()[:10] < until and LANGS[i % 3] == lang))]
        hits.sort(key=lambda i: (_instant(i), i), reverse=True)
        expected |= {(run, rank, i) for rank, i in enumerate(hits[: cap or None], 1)}
    found = search_runs(spark.createDataFrame(runs, FETCH_RUN), _archive(spark, 1300), keep=["id"])
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_matches_of_a_popular_hashtag_are_counted_and_not_listed_per_run(spark):
    runs = spark.createDataFrame([_run(i, "2024-12-01", None, None, 5, "feed") for i in range(40)], FETCH_RUN)
    matched = match_runs(runs, archive_keys(runs, _archive(spark, 1200), keep=["id"])).collect()
    assert sum(r["_matched"] for r in matched) == 40 * 1200 and len(matched) <= 40 * 4 * 3 * 6


def test_days_cut_off_by_a_cap_are_missing(spark):
    runs = spark.createDataFrame([_run(1, "2024-12-01", "2024-12-05", "pt", 250), _run(2, "2024-12-01", "2024-12-02", "pt", 9000)], FETCH_RUN)
    missing = missing_search_windows(runs, _archive(spark, 1200)).collect()
    assert [(str(r.since_date), str(r.until_date), r.days) for r in missing] == [("2024-12-02", "2024-12-03", 1)]


def test_days_are_counted_once_for_all_runs_of_one_search(spark):
    same = [_run(i, "2024-12-01", "2024-12-05", "pt", 250, tag=tag) for i, tag in enumerate(("hot", "HOT", "hot"))]
    windows = coverage._one_run_for_each_search(coverage._search_windows(spark.createDataFrame([*same, _run(9, "2024-12-01", "2024-12-05", "pt", 9000)], FETCH_RUN)))
    assert sorted(r.run_id for r in windows.collect()) == [0, 9]


def test_versions_of_a_post_are_ordered_before_it_is_listed_by_hashtag(spark, capsys):
    runs = spark.createDataFrame([_run(1, "2024-12-01", None, None, 5, "feed")], FETCH_RUN)
    missing_search_windows(runs, _archive(spark, 5)).explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(_tag" in line and ", id#" in line]
    assert not shuffled
