"""Author influence against the exact solution of its equations."""

from __future__ import annotations

import random

import numpy as np

from postlake.operators.influence import author_influence

KIND = "id long, inReplyToTweetId long, user struct<username:string>"


def _exact(edges, authors):
    n, place = len(authors), {a: i for i, a in enumerate(authors)}
    passed = np.zeros((n, n))
    for author, target in edges:
        passed[place[target], place[author]] += 1
    sent = passed.sum(axis=0)
    passed = np.where(sent > 0, passed / np.maximum(sent, 1), 1 / n)
    return dict(zip(authors, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


def test_influence_is_close_to_the_exact_solution(spark):
    pick = random.Random(2)
    author = {i: f"a{min(pick.randrange(60), pick.randrange(60))}" for i in range(600)}
    author |= {i: "hub" for i in range(600, 640)} | {640: None}
    parent = {i: pick.choice([None, 5, pick.randrange(641), pick.randrange(600, 641), 10_000]) for i in author}
    rows = [(i, parent[i], (author[i],)) for i in author]
    rows += [(1, parent[1], ("zz",)), (2, None, None)] + rows[:50]  # another version, one without its author, and repeats
    found = {r.username: r for r in author_influence(spark.createDataFrame(rows, KIND)).collect()}
    edges = [(author[i], author[p]) for i, p in parent.items() if p in author and author[i] and author[p] and author[i] != author[p]]
    exact = _exact(edges, sorted({a for a in author.values() if a}))
    assert found.keys() == exact.keys()
    assert all(abs(found[a].influence / value - 1) < 1e-3 for a, value in exact.items())
    assert all(found[a].replies_received == sum(target == a for _, target in edges) for a in exact)


def test_without_replies_all_authors_are_equal(spark):
    rows = [(1, None, ("a",)), (2, 1, ("a",)), (3, 99, ("b",))]
    assert {r.username: (r.replies_received, r.influence) for r in author_influence(spark.createDataFrame(rows, KIND)).collect()} == {"a": (0, 0.5), "b": (0, 0.5)}
    assert author_influence(spark.createDataFrame([], KIND)).isEmpty()
