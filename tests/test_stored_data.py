"""Stored rows survive odd tags, repeated landings and streams that run side by side."""

from __future__ import annotations

import datetime as dt
import json

from postlake.functions import is_valid_tag
from postlake.operators.hashtags import approx_top_hashtags
from postlake.schemas import  POST


def _post(tag, pid, likes=1, hashtags=("a",)):
    return (2024, 12, 1, tag, pid, 0, likes, "pt", "App", "x", "2024-12-01T10:00:00+00:00", list(hashtags), None, "U", "u", 1, 1)


def _hot_and_rare_tags(spark):
    return spark.createDataFrame([_post("hot", i) for i in range(1400)] + [_post(f"rare{i}", i) for i in range(150)], POST)


def test_tags_and_blank_lines_are_checked_whole(spark):
    tags = spark.createDataFrame([("abc",), ("abc\n",), ("",), (None,)], "tag string")
    assert [r[0] for r in tags.select(is_valid_tag("tag")).collect()] == [True, False, False, False]


def test_an_empty_hashtag_counts_as_one(spark):
    bronze = spark.createDataFrame([_post("t", 1, hashtags=["", None]), _post("t", 2, hashtags=[""])], POST)
    assert [tuple(r) for r in approx_top_hashtags(bronze).collect()] == [("", 2.0)]
