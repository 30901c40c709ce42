"""Operators checked against brute-force Python versions on small rows built here."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.operators.graph import connected_components, reply_thread_depth
from postlake.operators.ranking import number_rows, top_n_per_group
from postlake.operators.silver import dedupe_posts
from postlake.schemas import ARCHIVE_POST, POST

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(-5, 5), st.integers(0, 10**6)),
    min_size=1,
    max_size=60,
)


def _order(r):
    return (-r[1], r[2])


def _expected_numbers(rows):
    out = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=_order)
        for i, r in enumerate(members, 1):
            out.setdefault(r, []).append(i)
    return out


@SLOW
@given(groups)
def test_number_rows_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g STRING, v INT, tie INT")
    got = number_rows(df, ["g"], [F.col("v").desc(), F.col("tie").asc()], partitions=4).collect()
    expected = _expected_numbers(rows)
    by_row = {}
    for r in got:
        by_row.setdefault((r.g, r.v, r.tie), []).append(r["rank"])
    assert {k: sorted(v) for k, v in by_row.items()} == {k: sorted(v) for k, v in expected.items()}


@SLOW
@given(groups, st.integers(1, 4))
def test_top_n_matches_sorting(spark, rows, n):
    df = spark.createDataFrame(rows, "g STRING, v INT, tie INT")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("tie").asc()], n, salt_buckets=3).collect()
    expected = Counter((r, i) for r, ranks in _expected_numbers(rows).items() for i in ranks if i <= n)
    assert Counter(((r.g, r.v, r.tie), r["rank"]) for r in got) == expected


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


@SLOW
@given(st.integers(2, 40), st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=60))
def test_components_match_union_find(spark, n_nodes, pairs):
    nodes = [f"n{i:02d}" for i in range(n_nodes)]
    edges = [(nodes[a % n_nodes], nodes[b % n_nodes]) for a, b in pairs if a % n_nodes != b % n_nodes]
    nodes_df = spark.createDataFrame([(n,) for n in nodes], "node STRING")
    edges_df = spark.createDataFrame(edges, "src STRING, dst STRING") if edges else spark.createDataFrame([], "src STRING, dst STRING")
    got = {r.node: r.component for r in connected_components(nodes_df, edges_df).collect()}
    assert got == _union_find(nodes, edges)


def test_components_of_a_long_chain(spark):
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = list(zip(nodes[1:], nodes[:-1]))
    random.Random(4).shuffle(edges)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node STRING"), spark.createDataFrame(edges, "src STRING, dst STRING")
    ).collect()
    assert {r.component for r in got} == {"n000"}


def _archive_rows(parents):
    return [
        (i, "2024-12-01T00:00:00+00:00", "x", "pt", [], 0, 0, 0, 0, i, p, "App", None) for i, p in parents.items()
    ]


def _expected_depth(parents):
    out = {}
    for start in parents:
        cur, depth, seen = start, 0, set()
        while True:
            p = parents.get(cur)
            if p is None or p not in parents:
                out[start] = (cur, depth)
                break
            if cur in seen:
                out[start] = (None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    return out


@SLOW
@given(st.dictionaries(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 35)), min_size=1, max_size=30))
def test_reply_depth_matches_walking(spark, parents):
    got = {r.id: (r.root_id, r.depth) for r in reply_thread_depth(spark.createDataFrame(_archive_rows(parents), ARCHIVE_POST)).collect()}
    assert got == _expected_depth(parents)


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_dedupe_is_idempotent_and_order_free(spark):
    def row(i, tag):
        return (2024, 1, 1, tag, i, i % 3, None, "pt", None, "x", "2024-01-01", ["a", "b"], None, None, "u", 1, None)

    rows = [row(i % 5, t) for i in range(20) for t in ("a", "A")]
    df = spark.createDataFrame(rows, POST)
    once = sorted(map(tuple, dedupe_posts(df).collect()), key=repr)
    twice = sorted(map(tuple, dedupe_posts(dedupe_posts(df)).collect()), key=repr)
    shuffled = sorted(map(tuple, dedupe_posts(df.orderBy(F.rand(5))).collect()), key=repr)
    assert once == twice == shuffled
    assert len(once) == 10


@SLOW
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 59), st.sampled_from(["+00:00", "-03:00", "bad"])),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 45),
)
def test_capped_search_keeps_the_newest(spark, stamps, n):
    import datetime as dt

    from postlake.operators.search import cap_results

    rows, instants = [], {}
    for i, (hour, minute, offset) in enumerate(stamps, 1):
        date = "n/a" if offset == "bad" else f"2024-12-01T{hour:02d}:{minute:02d}:00{offset}"
        rows.append((i, date, "x", "pt", ["m"], 0, 0, 0, 0, i, None, "App", None))
        if offset != "bad":
            local = dt.datetime(2024, 12, 1, hour, minute)
            instants[i] = local + (dt.timedelta(hours=3) if offset == "-03:00" else dt.timedelta())
    def newest(i):
        return (i not in instants, -instants[i].timestamp() if i in instants else 0, -i)

    expected = sorted(range(1, len(rows) + 1), key=newest)[:n]
    got = [r.id for r in cap_results(spark.createDataFrame(rows, ARCHIVE_POST), n).orderBy("rank").collect()]
    assert got == expected
