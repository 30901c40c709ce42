"""Each corpus operation against a brute-force version or a round trip, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import tokenizers
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from postlake.llm import byte_bpe, decontamination, language, language_model, license_texts, licenses, near_duplicates, neighbours, token_files, toxicity, url_filter

DOCS = "doc_id long, text string, source string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _prose(seed: int, n: int, syllables: str = "ka to mi ra ne so lu pe") -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices(syllables.split(), k=chosen.randint(1, 3))) for _ in range(n))


# Odd rows for every test: NULLs, empty and blank texts, a repeated row and a very long text.
ODD = [(None, "no id here", "a"), (90, None, None), (91, "", "a"), (92, " \n\t", "a"), (93, "twice told", "a"), (93, "twice told", "a"), (94, _prose(5, 60_000), "a")]


def test_url_rules_match_a_plain_search(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "b.org/fr/x")]
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?q#f", "http://example.net/de/", "https://notnet/", "http://net", "x://b.org/fr/xy", "http://b.org/fr/y", "http://example.com/de", "http://"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    found = rows.select(url_filter.url_host("url").alias("host"), url_filter.url_path("url").alias("path"), url_filter.judge_urls(spark, rules, "url").alias("j")).collect()
    assert [tuple(r[:2]) for r in found[3:5]] == [("a.example.net", "/en/1"), ("example.net", "/de/")]
    for row in found:
        fits = [r for _, r in rules if f".{row.host}".endswith("." + r.split("/")[0]) and row.path.startswith("/" + r.split("/", 1)[1])]
        best = max(fits, key=len, default=None)
        assert (row.j.rule, row.j.verdict) == (best, next((v for v, r in rules if r == best), "allow")), row


def test_language_model_counts_and_normalises(spark):
    rows = [(i, _prose(i, 40), "a") for i in range(30)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    got = language_model.score_texts(docs, F.coalesce(F.col("doc_id") < 20, F.lit(False))).collect()
    tokens = [[*(t or "").encode().lower().split(), None] for _, t, _ in rows]
    seen = Counter(w for (i, _, _), words in zip(rows, tokens, strict=True) if i is not None and i < 20 for w in words)
    total = sum(seen.values())
    expected = sorted((len(w), sum(x in seen for x in w), round(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in w), 3)) for w in tokens)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == expected
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)
    before, after = np.divmod(np.arange(9), 3)
    model = language_model.fit_log_bilinear(before, after, np.array([0, 9, 1, 8, 0, 1, 1, 1, 0]), 3)
    chances = model.log_chance(before, after).reshape(3, 3)
    assert np.allclose(np.exp(chances).sum(axis=1), 1, atol=1e-5) and chances[0, 1] > chances[0, 0]


def test_language_model_scores_equal_a_plain_sum(spark, monkeypatch):
    rows = [(i, _prose(i, 60), "a") for i in range(40)] + ODD
    texts = [[*(t or "").encode().lower().split()] for _, t, _ in rows]
    counts = Counter(w for words in texts[:30] for w in words)
    endings = 255
    own = round(5 * (counts.total() + 30) ** (1 / 3))
    ranked = sorted(counts, key=lambda w: (-counts[w], w))
    classes = {w: 1 + endings + i for i, w in enumerate(ranked[:own])}
    share = Counter({1 + i: 1 for i in range(endings)})  # of the words that a class shares
    for word in ranked[own:]:
        share[1 + zlib.crc32(word[-2:]) % endings] += counts[word] + 1
    n = 1 + endings + own
    random_ = np.random.default_rng(3)
    contexts, words, bias = random_.normal(size=(n, 4)), random_.normal(size=(n, 4)), random_.normal(size=n)
    scores = contexts @ words.T + bias
    norms = np.log(np.exp(scores).sum(axis=1))
    monkeypatch.setattr(language_model, "fit_log_bilinear", lambda *_: language_model.LogBilinear(contexts, words, bias, norms))
    monkeypatch.setattr(language_model, "KNOWN", 100)  # so that some words reach the texts through the join

    def plain(text: list[bytes]) -> float:
        total, last = 0.0, 0
        for word in [*text, None]:
            now = 0 if word is None else classes.get(word, 1 + zlib.crc32((word or b"")[-2:]) % endings)
            total += (scores[last, now] - norms[last]) / math.log(10)
            if word is not None and word not in classes:
                total += math.log10((counts[word] + 1) / share[now])
            last = now
        return total

    docs = spark.createDataFrame(rows, DOCS)
    got = language_model.score_texts(docs, F.coalesce(F.col("doc_id") < 30, F.lit(False))).collect()
    assert len(counts) > 150 and np.allclose(sorted(r.score for r in got), sorted(map(plain, texts)), rtol=1e-6)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe.load(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")


def test_byte_bpe_agrees_with_the_public_library(spark, bpe):
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = ["a  b\n\n c", "I'll  we've\r\n12 3.5", "日本語 😀😀", "<|endoftext|>", "a" * 500, "x\0 y", *(t or "" for _, t, _ in ODD)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").select("text", byte_bpe.encode(bpe, "text").alias("ids"))
    for row in docs.select("text", "ids", byte_bpe.decode(bpe, "ids").alias("back")).collect():
        assert row.ids == public.encode_ordinary(row.text) and bytes(row.back).decode() == row.text
    assert sorted(bpe.hash.slots(list(bpe.ranks)).tolist()) == list(range(len(bpe.ranks)))


def test_checked_encoding_equals_plain_encoding(spark, bpe):
    docs = spark.createDataFrame([("one  two",), ("",), (None,), ("caf\u00e9 \U0001f600\n\n x",), ("ab " * 3000,)], "text string")
    found = docs.select(byte_bpe.encode(bpe, "text").alias("ids"), byte_bpe.encode_checked(bpe, "text").alias("checked"))
    for row in found.collect():
        assert row.checked.ids == row.ids and row.checked.round_trip


def test_encoding_digests_equal_those_of_the_encoding(spark, bpe):
    docs = spark.createDataFrame([("one  two",), ("",), (None,), ("caf\u00e9 \U0001f600\n\n x",), ("ab " * 3000,)], "text string")
    found = docs.select("text", byte_bpe.encode(bpe, "text").alias("ids"), byte_bpe.encode_digests(bpe, "text").alias("d")).collect()
    for row in found:
        assert row.d.n_tokens == len(row.ids)
        assert row.d.ids_sha256 == hashlib.sha256(",".join(map(str, row.ids)).encode()).hexdigest()
        assert row.d.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_neighbours_are_exact_in_ties_and_reach_recall(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(1500, 32))
    vectors[100:700] = vectors[7]  # one vector with very many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 32), (2000, None), (2020, [0.0] * 32), (2040, [float("nan")] * 32), (2060, [1.0]), (2080, [None] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).collect()
    scores, hits = vectors @ vectors.T, 0
    for query in range(0, 1500, 50):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:10]
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(abs(s - scores[query, i]) < 1e-9 for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(best))
    assert hits / (30 * 10) >= 0.9 and {r.query_id for r in got} == set(range(0, 1500, 50))


def _exact_share(got: list, vectors: np.ndarray, queries: range, k: int) -> float:
    scores = vectors @ vectors.T
    best = {q: {*[i for i in np.argsort(-scores[q]).tolist() if i != q][:k]} for q in queries}
    return sum(r.vec_id in best[r.query_id] for r in got) / sum(map(len, best.values()))


def test_neighbours_with_one_very_long_vector_and_in_a_tiny_table(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[3] *= 100
    for some, k in ((vectors, 10), (vectors[:8], 20)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(some)], "vec_id long, embedding array<double>")
        got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=k).collect()
        assert _exact_share(got, some, range(0, len(some), 50), k) >= 0.9


def test_a_crowded_bucket_is_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 100)
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(1200, 32))
    vectors[:600] = vectors[0] + random_.normal(0, 0.01, (600, 32))  # different, but close together
    applied = PandasCogroupedOps.applyInArrow

    def watched(self, func, schema):
        def checked(filed, asking):
            if filed.num_rows > 200:
                raise ValueError("a part holds too many rows")
            return func(filed, asking)

        return applied(self, checked, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", watched)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).collect()
    assert _exact_share(got, vectors, range(0, 1200, 50), 10) >= 0.9


def test_licenses_match_pairwise_dice(spark):
    texts = ["Some text.\nReleased under the MIT License.", "licensed UNDER the apache-license version 2.0!", "the license of this work", "This work is under the GNU General Public License, version 3"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + ODD, DOCS)
    templates = licenses.license_templates(spark)
    got = {(r.doc_id, r.segment): (r.license, round(r.dice, 6)) for r in licenses.find_licenses(docs, templates).collect()}

    def pairs(text: str) -> set:
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(words, words[1:], strict=False))

    expected = {}
    for i, text in enumerate(texts):
        for line in {*text.split("\n"), text}:  # lines, and the text as one paragraph
            dice = [(-2 * len(pairs(line) & pairs(t)) / (len(pairs(line)) + len(pairs(t))), name) for name, t in templates.collect()]
            if -min(dice)[0] >= 0.8:
                expected[i, line] = min(dice)[1], round(-min(dice)[0], 6)
    assert got == expected and len(got) >= 2


def test_licenses_are_found_inside_lines_and_comments(spark):
    texts = dict(license_texts.TEXTS)  # the last text of each licence
    gpl = next(t for name, t in license_texts.TEXTS if name == "GPL-3.0")
    header = "/*\n * Frobnicate, a made-up program.\n *\n" + "".join(f" * {line.strip()}\n" for line in gpl.split("\n")) + " *\n * More words.\n */\nint main;"
    rows = [
        (0, "2024 Foo Inc. Released under the MIT License. See LICENSE for details."),
        (1, header),
        (2, f"{_prose(1, 300)} {texts['BSD-2-Clause']} {_prose(2, 300)}"),
        (3, texts["BSD-3-Clause"].replace(" 2. Redis", "\n\n2. Redis").replace("THIS SOFTWARE IS", "\n\nTHIS SOFTWARE IS")),
        (4, _prose(3, 300)),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.license_templates(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "GPL-3.0"), (2, "BSD-2-Clause"), (3, "BSD-3-Clause")]
    assert next(r.segment for r in found if r.doc_id == 0) == "Released under the MIT License."


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    base = _prose(1, 400).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 9)] + [_prose(i, 60) for i in range(2, 40)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + ODD
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    prints = np.array(sorted({r.fingerprint for r in found})).view(np.uint64)
    groups = {int(p): {int(p)} for p in prints}
    for a in prints:
        for b in prints[np.bitwise_count(prints ^ a) <= 4]:
            if groups[int(a)] is not groups[int(b)]:
                groups[int(a)] |= groups[int(b)]
                for x in groups[int(a)]:
                    groups[x] = groups[int(a)]
    ids = {}
    for r in found:
        ids.setdefault(int(np.int64(r.fingerprint).view(np.uint64)), []).append(r.doc_id)
    for r in found:
        members = [i for p in groups[int(np.int64(r.fingerprint).view(np.uint64))] for i in ids[p] if i is not None]
        assert r.component_id == min(members, default=None)


def test_golay_keys_find_every_pair_within_four_bits():
    draw = np.random.default_rng(4)
    prints = draw.integers(0, 1 << 63, 4000, dtype=np.uint64) << np.uint64(1)
    near = prints.copy()
    for _ in range(4):
        near ^= np.uint64(1) << draw.integers(0, 64, 4000, dtype=np.uint64)
    pairs = [set(zip(*(x.tolist() for x in near_duplicates.bucket_keys(p)), strict=True)) for p in (prints, near)]
    assert {owner for _, owner in pairs[0] & pairs[1]} == set(range(4000))


def test_leaks_are_found_inside_long_texts(spark):
    items = spark.createDataFrame([(1, _prose(50, 30) + ". " + _prose(51, 8) + "."), (2, _prose(52, 12)), (3, None), (4, "")], "item_id long, text string")
    first, second = (r.text for r in items.orderBy("item_id").limit(2).collect())
    texts = [_prose(60, 500) + " " + first.upper() + " " + _prose(61, 90), second, first.split(".")[0], _prose(62, 300)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)] + ODD, DOCS)
    hits = docs.select("doc_id", F.explode(decontamination.leaked_items(docs, decontamination.question_and_answer(items))).alias("h")).collect()
    assert sorted((r.doc_id, r.h.item_id) for r in hits) == [(0, 1), (1, 2)]


def test_token_files_round_trip(spark, work):
    docs = spark.createDataFrame([(i, _prose(i, 50 * i), "a") for i in range(40)] + ODD, DOCS)
    ids = docs.select("doc_id", token_files.tokenize(f"{TOKENIZERS}/byte_bpe_50k.json", "text", end=2).alias("ids"))
    token_files.write_token_files(ids, work)
    back = sorted(token_files.read_token_files(spark, work).collect(), key=lambda r: r.start)
    assert [r.start for r in back] == np.cumsum([0, *(r.n_tokens for r in back)])[:-1].tolist()
    assert [r.doc_id for r in back] == [None, *sorted(r.doc_id for r in back[1:])]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in back) == sorted(r.ids for r in ids.collect())
    short = docs.select("doc_id", token_files.tokenize_short(f"{TOKENIZERS}/byte_bpe_50k.json", "text", end=2).alias("ids"))
    token_files.write_token_files(short, f"{work}/short")
    assert sorted(token_files.read_token_files(spark, f"{work}/short").collect(), key=lambda r: r.start) == back
    lengths = token_files.code_lengths(np.array([2**i for i in range(30)]))
    assert lengths.max() <= token_files.MOST_BITS and (0.5 ** lengths.astype(float)).sum() == 1


def test_token_ids_equal_the_library_of_the_tokenizer_file(spark):
    public = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    public.encode_special_tokens = True
    pick, signs = random.Random(4), "a b\n\t\r\x0b\x1c\x85\xa0\u3000\u200b \u00e9 \u00df 1 \u00b2 's 't . , ! \u65e5 \U0001f600 \0".replace("  ", " ")
    texts = ["".join(pick.choices(signs, k=pick.randint(1, 30))) for _ in range(3000)]
    texts += ["", " ", " a", "a ", "<|endoftext|> x", " " * 300_000, "\n" * 300_000, "a" * 30_000 + " b", _prose(7, 60_000)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = rows.select("text", token_files.tokenize(f"{TOKENIZERS}/byte_bpe_50k.json", "text", end=2).alias("ids")).collect()
    assert all(r.ids == [*public.encode(r.text or "", add_special_tokens=False).ids, 2] for r in found)


def test_token_files_hold_large_vocabularies_and_no_documents(spark, work):
    ids = spark.range(70).select(F.col("id").alias("doc_id"), F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 999).cast("array<int>").alias("ids"))
    token_files.write_token_files(ids, f"{work}/large")
    back = token_files.read_token_files(spark, f"{work}/large").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in back} == {r.doc_id: r.ids for r in ids.collect()}
    token_files.write_token_files(ids.limit(0), f"{work}/none")
    assert token_files.read_token_files(spark, f"{work}/none").isEmpty()


def test_languages_are_told_apart_and_junk_rejected(spark):
    speech = {"x": "ka to mi ra", "y": "schu ver ten burg", "z": "ción mente ado ez"}
    rows = [(i, _prose(i, 30, s), lang) for i in range(60) for lang, s in speech.items()]
    docs = spark.createDataFrame(rows + ODD + [(95, "123 456 !!!", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 40"), per_language=100)
    found = docs.select("doc_id", "lang", language.predict_language(model, "text").alias("p")).collect()
    new = [r for r in found if r.doc_id is not None and 40 <= r.doc_id < 60]
    assert sum(r.lang == r.p.language for r in new) >= 0.95 * len(new)
    assert all(r.p.language == "und" and r.p.rejected for r in found if r.doc_id in (90, 91, 92, 95))
    none = language.fit_language_model(docs.limit(0))
    assert {r.l for r in docs.select(language.predict_language(none, "text")["language"].alias("l")).collect()} == {"und"}


def test_copies_do_not_change_the_language_model(spark):
    speech = {"x": "ka to mi ra", "y": "schu ver ten burg"}
    docs = spark.createDataFrame([(_prose(i, 30, s), lang) for i in range(40) for lang, s in speech.items()], "text string, lang string")
    copied = docs.union(docs.limit(10).crossJoin(spark.range(50)).select("text", "lang"))
    one, two = (language.fit_language_model(d, per_language=30) for d in (docs, copied))
    assert np.array_equal(one.table, two.table)


def test_disguised_insults_score_like_plain_ones(spark):
    # Made-up texts for this test: an invented insult, spelt plainly in training and disguised later.
    plain = [(i, _prose(i, 40) + (" you gromlik person" if i % 3 == 0 else " you kind person"), "a") for i in range(240)]
    hidden = [(1000 + i, _prose(500 + i, 40) + f" {w}", "a") for i, w in enumerate(["gr0ml1k", "g r o m l i k", "grooomlik", "gromlik!", "kind"])]
    docs = spark.createDataFrame(plain + hidden + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(model, "text").alias("s")).collect()}
    assert [score[1000 + i] >= 0.5 for i in range(5)] == [True, True, True, True, False]
    assert score[90] == score[91] < 0.5
    assert toxicity.fit_toxicity_model(docs.limit(0), labels.limit(0)).grams.size == 0


def test_insults_of_a_rare_language_count_as_much(spark):
    # Made-up texts for this test: a common and a rare invented language, each with its own insults.
    def text(i: int) -> tuple[str, int]:
        rare, toxic = i % 12 == 0, i % 5 == 0
        insults = ["zworpal", "zwirnok", "zwaltep"] if rare else ["gromlik", "satilov", "pekturn"]
        kind = ["friend", "person", "people"]
        return f"{_prose(i, 40, 'bu do gi fa we') if rare else _prose(i, 40)} {' '.join(insults if toxic else kind)}", int(toxic)

    made = [(i, *text(i)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "a") for i, t, _ in made], DOCS)
    model = toxicity.fit_toxicity_model(docs.where("doc_id < 900"), spark.createDataFrame([(i, x) for i, _, x in made], "doc_id long, toxic int"))
    found = {r.doc_id for r in docs.where("doc_id >= 900").where(toxicity.toxicity(model, "text") >= 0.5).collect()}
    assert found == {i for i, _, toxic in made if toxic and i >= 900}


def test_restoring_finds_the_cheapest_of_all_readings():
    rng = np.random.default_rng(3)
    letters = rng.uniform(0.5, 6, (toxicity.SYMBOLS,) * 3)

    def readings(token: str, one: int = 0, two: int = 0, last: str = "") -> list[tuple[float, str]]:
        if not token:
            return [(0.0, "")]
        char, rest, out = token[0], token[1:], []
        spelt = [(char, 0.0)] if char.isalpha() else [(x, toxicity.AS_LETTER) for x in toxicity.LOOKS_LIKE.get(char, "")]
        for letter, cost in spelt:
            code = ord(letter) - 96
            out += [(cost + letters[one, two, code] + c, letter + t) for c, t in readings(rest, two, code, letter)]
            if letter == last:
                out += [(toxicity.MERGED + c, t) for c, t in readings(rest, one, two, last)]
        if char == " ":
            out += [(toxicity.KEPT_GAP + letters[one, two, 0] + c, " " + t) for c, t in readings(rest, two, 0)]
            out += readings(rest, one, two, last)
        elif not char.isalpha():
            passed = toxicity.PASSED_OVER if char in toxicity.LOOKS_LIKE else 0.0
            out += [(passed + c, t) for c, t in readings(rest, one, two, last)]
        return out

    for token in ["1d10t", "aabb", "a b c", "$|@-a", "l1|i", "x", "0o 0o"]:
        assert toxicity.restore(letters, token) == min(readings(token + " "))[1].strip(), token


def test_doubled_drawn_out_and_symbol_only_insults_are_restored(spark):
    # Made-up texts for this test, with two invented insults.
    plain = [(i, _prose(i, 40) + (f" you {'gromlik' if i % 2 else 'satil'} person" if i % 3 == 0 else " you kind person"), "a") for i in range(360)]
    hidden = ["ggrroommlliikk", "gr" + "o" * 60 + "mlik", "$@+!|", "kind", "2024"]
    docs = spark.createDataFrame(plain + [(1000 + i, _prose(500 + i, 40) + f" {w}", "a") for i, w in enumerate(hidden)], DOCS)
    model = toxicity.fit_toxicity_model(docs, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(360)], "doc_id long, toxic int"))
    score = {r.doc_id: r.s for r in docs.where("doc_id >= 1000").select("doc_id", toxicity.toxicity(model, "text").alias("s")).collect()}
    assert [score[1000 + i] >= 0.5 for i in range(5)] == [True, True, True, False, False]


def test_fingerprints_equal_a_plain_majority(spark):
    rows = [(i, _prose(i, 3 * i), "a") for i in range(12)] + ODD
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()

    def plain(text: str | None) -> int:
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    assert sorted(r.fingerprint % (1 << 64) for r in got) == sorted(plain(text) for _, text, _ in rows)


def test_frequent_and_rare_keys_find_their_row(spark):
    rows = spark.range(4000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN -1 ELSE id END AS key")
    table = rows.select("key").distinct().selectExpr("key", "key * 2 AS found")
    got = near_duplicates._look_up(rows, table, "key").collect()
    assert sorted((r.id, r.found) for r in got) == [(i, -2 if i % 3 == 0 else 2 * i) for i in range(4000)]


def test_empty_tables_give_empty_results(spark, bpe):
    docs, vectors = spark.createDataFrame([], DOCS), spark.createDataFrame([], "vec_id long, embedding array<double>")
    items = decontamination.question_and_answer(spark.createDataFrame([], "item_id long, text string"))
    found = [
        docs.select(url_filter.judge_urls(spark, [("block", "net/")], "text")),
        language_model.score_texts(docs, F.lit(True)),
        docs.select(byte_bpe.encode_checked(bpe, "text")),
        neighbours.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0),
        licenses.find_licenses(docs, licenses.license_templates(spark)),
        near_duplicates.near_duplicate_groups(docs),
        docs.select(decontamination.leaked_items(docs, items)),
    ]
    assert all(result.isEmpty() for result in found)


def test_language_model_learns_from_every_count_of_a_pair(spark, monkeypatch):
    seen = []
    fit = language_model.fit_log_bilinear
    monkeypatch.setattr(language_model, "fit_log_bilinear", lambda *given: seen.append(given) or fit(*given))
    docs = spark.createDataFrame([(i, "a b " * 3000 + f"w{i}") for i in range(200)], "doc_id long, text string")
    language_model.score_texts(docs, F.lit(True))
    counts = seen[0][2]
    assert counts.sum() == 200 * 6002 and counts.max() == 200 * 3000  # each word and each end follows something


def test_the_language_sample_is_packed_without_loss_and_ordered_by_content():
    rng = np.random.default_rng(3)
    plain = []
    for _ in range(40):
        buckets = np.unique(np.concatenate([np.arange(30), rng.integers(30, 1 << 16, 2000)]))
        plain.append((buckets, 1 + rng.poisson(0.4, len(buckets))))
    plain.append(plain[0])
    texts, target = [language._packed(*text) for text in plain], [1, *range(39), 0]
    shares = [(buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)) for buckets, counts in plain]
    for text, expected in zip(texts, shares, strict=True):
        assert len(text) < 3 * len(expected[0])
        assert all(np.array_equal(a, b) for a, b in zip(language._unpacked(text), expected, strict=True))
    assert language._in_order(texts, target) == sorted(range(41), key=lambda i: (shares[i][0].tobytes(), shares[i][1].tobytes(), target[i]))
