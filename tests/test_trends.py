"""Hashtag bursts, hashtag lift and the days on which likes were gained, on small tables with known results."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from postlake.operators import coverage, hashtags

POSTS = "post_id long, username string, like_count int, posted_at_raw string, hashtags array<string>"


def test_bursts_count_quiet_days_and_forget_after_four_weeks(spark):
    def posts(day: str, n: int, first: int) -> list[tuple]:
        return [(first + i, "u", 1, f"{day}T10:00:00+00:00", ["Tag", None, "tag"]) for i in range(n)]

    rows = posts("2025-01-01", 112, 0) + posts("2025-01-29", 12, 200) + posts("2025-01-30", 10, 300) + posts("2025-01-31", 9, 400)
    rows += [*rows[:50], (None, "u", 1, "2025-01-30T10:00:00+00:00", ["tag"]), (999, "u", 1, "n/a", ["tag"]), (998, "u", 1, "2025-01-30", None)]
    found = {(r.hashtag, str(r.post_day)): (r.posts, r.usual_posts) for r in hashtags.hashtag_bursts(spark.createDataFrame(rows, POSTS)).collect()}
    # usually 112 / 28 = 4 posts on the 29th, 12 / 28 on the 30th
    assert found == {("tag", "2025-01-01"): (112, 0.0), ("tag", "2025-01-29"): (12, 4.0), ("tag", "2025-01-30"): (10, 12 / 28)}


def test_lift_compares_posts_within_an_author(spark):
    rows = []
    for i in range(10):  # popular or not, each earns four times as many with the hashtag
        plain = 10**i % 997
        rows += [(10 * i, f"u{i}", 4 * (1 + plain) - 1, None, ["A"]), (10 * i + 1, f"u{i}", plain, None, []), (10 * i + 1, None, None, None, ["", None])]
    rows += [(900, "always", 9000, None, ["a"]), (901, None, 5, None, ["a"]), (902, "u1", None, None, ["a"]), (None, "u2", 7, None, ["a"])]
    (found,) = hashtags.hashtag_lift(spark.createDataFrame(rows, POSTS)).collect()
    assert (found.hashtag, found.authors) == ("a", 10) and found.lift == pytest.approx(4)


def test_likes_are_spread_over_the_time_between_observations(spark):
    utc = dt.timezone.utc
    runs = [(1, dt.datetime(2025, 1, 3, tzinfo=utc)), (2, dt.datetime(2025, 1, 4, 12, tzinfo=utc)), (3, dt.datetime(2025, 1, 1, tzinfo=utc)), (4, dt.datetime(2025, 1, 4, 12, tzinfo=utc))]
    post = {"id": 7, "date": "2025-01-01T09:00:00-03:00"}  # noon in UTC
    lines = [(1, {**post, "likeCount": 30}), (1, {**post, "likeCount": 30}), (2, {**post, "likeCount": 15}), (4, {**post, "likeCount": 12}), (3, {**post, "likeCount": 99})]
    lines += [(1, {"id": 8, "date": "n/a", "likeCount": 5}), (1, {"id": 9, "date": post["date"]})]
    # the last line is cut off on purpose
    landed = spark.createDataFrame([(run, "T", i, json.dumps(line)) for i, (run, line) in enumerate(lines)] + [(1, "T", 99, "{broken")], "run_id long, search_tag string, line_no int, line string")
    found = coverage.likes_gained_by_day(spark.createDataFrame(runs, "run_id long, run_at timestamp"), landed).orderBy("day").collect()
    # 30 likes in 36 hours, then 15 lost in 36 hours; the run at midnight leaves no time on its own day
    assert [(str(r.day), r.posts) for r in found] == [("2025-01-01", 1), ("2025-01-02", 1), ("2025-01-03", 1), ("2025-01-04", 1)]
    assert [r.likes_gained for r in found] == pytest.approx([10, 20, -10, -5])
