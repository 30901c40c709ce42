"""Approximate queries checked against exact answers computed by DuckDB, within their stated bounds."""

from __future__ import annotations

import math

import compare
from postlake.plans import reports

EXACT_USERS = """SELECT search_tag, year, month, day, count(DISTINCT username) AS n
FROM bronze_posts GROUP BY ALL"""

LIKES = """SELECT search_tag, list_sort(list(like_count)) AS v FROM (SELECT DISTINCT * FROM bronze_posts)
WHERE like_count IS NOT NULL GROUP BY search_tag"""

NEAR = """WITH posts AS (
  SELECT post_id, min(text) AS text FROM bronze_posts WHERE post_id IS NOT NULL AND text IS NOT NULL GROUP BY post_id
), words AS (
  SELECT DISTINCT post_id, w FROM posts, unnest(regexp_split_to_array(lower(text), '\\s+')) AS u(w) WHERE w <> ''
), sizes AS (SELECT post_id, count(*) AS n FROM words GROUP BY post_id),
shared AS (
  SELECT a.post_id AS pa, b.post_id AS pb, count(*) AS k FROM words a JOIN words b ON a.w = b.w AND a.post_id < b.post_id GROUP BY 1, 2
)
SELECT pa, pb, k / (sa.n + sb.n - k) AS j FROM shared JOIN sizes sa ON sa.post_id = pa JOIN sizes sb ON sb.post_id = pb
WHERE k / (sa.n + sb.n - k) >= 0.8"""


def test_distinct_users_within_five_percent(spark, lake):
    _, exact = compare.duck_rows(EXACT_USERS, lake)
    truth = {r[:4]: r[4] for r in exact}
    got = {tuple(r[:4]): r[4] for r in reports.approx_distinct_users_per_tag_day(spark, lake).collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        assert (got[key] == 0) if n == 0 else abs(got[key] - n) <= 0.05 * n


def test_like_quantiles_within_rank_bound(spark, lake):
    _, rows = compare.duck_rows(LIKES, lake)
    values = {tag: list(v) for tag, v in rows}
    got = {r.search_tag: r for r in reports.approx_like_quantiles_by_tag(spark, lake).collect()}
    assert set(got) == set(values)
    for tag, v in values.items():
        n = len(v)
        assert got[tag].rows == n
        for q, p in ((0.5, got[tag].p50), (0.9, got[tag].p90), (0.99, got[tag].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == p]
            assert positions and min(abs(i - target) for i in positions) <= 0.01 * n + 1


def test_near_duplicates_recall_and_exactness(spark, lake):
    _, rows = compare.duck_rows(NEAR, lake)
    truth = {(a, b): j for a, b, j in rows}
    got = {(r.post_a, r.post_b): r.similarity for r in reports.near_duplicate_posts(spark, lake).collect()}
    wanted = {k for k, j in truth.items() if j >= 0.9}
    assert len(wanted & set(got)) >= 0.9 * len(wanted)
    assert all(k in truth and math.isclose(truth[k], s) for k, s in got.items())
