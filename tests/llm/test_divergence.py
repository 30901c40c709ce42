"""Source divergence against a plain Python version with unbounded integers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from postlake.llm.divergence import Comparison, shares, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
KIND = "text string, lang string, source string, value int"


def _plain(rows, min_docs=3, top=200):
    docs = [(Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")), lang or "", source or "") for text, lang, source, _ in rows]
    found = []
    for lang in {d[1] for d in docs}:
        mine = [(c, s) for c, d, s in docs if d == lang]
        within = Counter(t for c, _ in mine for t in c)
        kept = [t for t, n in within.items() if n >= min_docs]
        sums = {s: sum((c for c, x in mine if x == s), Counter()) for s in {s for _, s in mine}}

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in sums.items()}, share(sum(sums.values(), Counter()))
        for s in sums:
            pairs = {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sums if o != s}
            terms = {t: (p[s][t] - q[t]) ** 2 // q[t] for t in kept if sums[s][t] and p[s][t] > q[t]}
            for part, values in (("pair", pairs), ("term", terms)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))
                found += [(lang, s, part, item, values[item], i + 1) for i, item in enumerate(order) if part == "pair" or i < top]
    return sorted(found)


def test_matches_plain_arithmetic(spark):
    pick, words = random.Random(6), "Ka to MI ra Été été so_lu x1y naïve 日本 the the The".split()
    rows = [(" ".join(pick.choices(words + [f"w{i % 17}q"], k=pick.randint(0, 12))), pick.choice(["a", "b", None, ""]), pick.choice(["s", "t", "u", None]), i) for i in range(300)]
    rows += [(None, "a", "silent", 0), ("", "quiet", "x", 0), ("12 !?", "quiet", "y", 0), ("lone", "single", "z", 0), ("same row " * 40, "a", "s", 1), ("same row " * 40, "a", "s", 1)]
    docs = spark.createDataFrame(rows, KIND).repartition(7)
    for top in (200, 3):
        assert sorted(map(tuple, source_divergence(docs, top_terms=top).collect())) == _plain(rows, top=top)
    assert source_divergence(docs.limit(0)).isEmpty()


def test_shares_are_exact_beyond_64_bits():
    count, total = 8_000_000_000_000, 9_000_000_000_000
    assert shares(np.array([count]), total, 7).tolist() == [1 + 10**9 * (count + 1) // (total + 7)]


def test_sparse_sums_equal_dense_ones():
    counts = np.random.default_rng(1).poisson(0.3, (500, 6))
    compared = Comparison(counts.sum(axis=0), 500)
    compared.add(counts[:200])
    compared.add(counts[200:])
    p = shares(counts, counts.sum(axis=0), 500)
    assert (compared.sums == ((p[:, :, None] - p[:, None, :]) ** 2 // p[:, None, :]).sum(axis=0)).all()
