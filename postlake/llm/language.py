"""Language identification with averaged subword embeddings.

A text is the average of learned embeddings of its words' hashed byte n-grams, followed by a linear
softmax over the languages. Both layers are trained together by stochastic gradient descent in
numpy. After training they fold into one small table of a value per bucket and language, which
workers receive by broadcast; predicting costs one look-up per word.

The model is fitted on a sample: at most about ``per_language`` different texts of each language, picked by a
hash, each as a whole and as a short excerpt. A quarter of the sample is kept out of the training
and sets the softmax temperature and the confidence below which a text is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import WordValues, slices, subword_buckets, word_pieces

UNDETERMINED = "und"
SIZES = (2, 3, 4, 5)
BITS = 16


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # a row per bucket: what one n-gram adds to each language's score
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = (sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature
        logits -= logits.max(axis=1, keepdims=True)
        odds = np.exp(logits)
        return odds / odds.sum(axis=1, keepdims=True)


def _packed(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending buckets and how often each occurs, in about a quarter of their size as plain arrays."""
    return zlib.compress(np.concatenate([np.diff(buckets, prepend=0), counts]).astype("<i4").tobytes(), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets, and the share that each has in the text."""
    steps, counts = np.frombuffer(zlib.decompress(packed), "<i4").reshape(2, -1)
    return np.cumsum(steps, dtype=np.int32), (counts / counts.sum()).astype(np.float32)


def _in_order(texts: list[bytes], target: list[int]) -> list[int]:
    """Positions of the packed texts by their content, whatever order they came in; few are unpacked at a time."""
    starts = [_unpacked(text)[0][:16].tobytes() for text in texts]

    def content(i: int) -> tuple[bytes, bytes, int]:
        buckets, shares = _unpacked(texts[i])
        return buckets.tobytes(), shares.tobytes(), target[i]

    alike = groupby(sorted(range(len(texts)), key=starts.__getitem__), key=starts.__getitem__)
    return [i for _, some in alike for i in sorted(some, key=content)]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of each sampled text with their counts, as a whole and as an excerpt of 1 to 24 words."""
    for batch in batches:
        rows = []
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            whole, some = np.zeros(1 << BITS, np.int64), []
            for words in word_pieces(text):
                whole += np.bincount(subword_buckets(words, SIZES, BITS)[0], minlength=1 << BITS)
                some = some or words
            seed = zlib.crc32(text)
            start = seed % max(1, len(some))
            excerpt = subword_buckets(some[start : start + 1 + (seed >> 8) % 24], SIZES, BITS)[0]
            for counts in (whole, np.bincount(excerpt, minlength=1 << BITS)):
                if len(buckets := np.flatnonzero(counts)):
                    rows.append((language, seed % 4 == 0, _packed(buckets, counts[buckets])))
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.bool_(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["language", "kept_out", "packed"])


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 600,
    width: int = 16,
    epochs: int = 6,
    rate: float = 2.0,
    most_lost: float = 0.001,
) -> LanguageModel:
    """Fit on texts with a known language; rows with a NULL language or without a letter are skipped.

    ``per_language`` bounds the sample, ``most_lost`` the share of the texts kept out of training
    that rejection may cost. An empty table gives a model without languages, which answers
    ``und`` throughout.
    """
    known = labelled.select(F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text")).where(
        F.col("_lang").isNotNull() & F.col("_text").rlike(r"\p{L}")
    )
    different = known.select("_lang", F.xxhash64("_text")).distinct()  # copies count once
    sizes = {r["_lang"]: r["n"] for r in different.groupBy("_lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    part = F.lit(0.0)
    for language, n in sizes.items():
        part = F.when(F.col("_lang") == language, F.lit(per_language / n)).otherwise(part)
    picked = F.pmod(F.xxhash64("_text"), F.lit(1_000_000)) < part * 1_000_000
    sample = (
        known.where(picked)
        .dropDuplicates(["_lang", "_text"])
        .select("_lang", F.col("_text").cast("binary"))
        .mapInArrow(_examples, "language string, kept_out boolean, packed binary")
        .toArrow()
    )
    target = [languages.index(x) for x in sample["language"].to_pylist()]
    kept_out = sample["kept_out"].to_pylist()
    texts = sample["packed"].to_pylist()  # they stay packed, as the driver's memory holds them all
    order = _in_order(texts, target)
    random = np.random.default_rng(7)
    embedding = random.normal(0, 1 / width, (1 << BITS, width)).astype(np.float32)
    weights = np.zeros((len(languages), width), np.float32)
    bias = np.zeros(len(languages), np.float32)
    train = [i for i in order if not kept_out[i]] or order
    steps, done = epochs * len(train), 0
    for _ in range(epochs):
        for i in random.permutation(train):
            buckets, shares = _unpacked(texts[i])
            hidden = shares @ embedding[buckets]
            logits = weights @ hidden + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target[i]] -= 1
            now = rate * (1 - done / steps)
            back = error @ weights
            weights -= now * np.outer(error, hidden)
            bias -= 0.01 * now * error
            embedding[buckets] -= (now * shares)[:, None] * back
            done += 1
    model = LanguageModel(languages, embedding @ weights.T, bias)
    held = [i for i in order if kept_out[i]] or order
    sums = np.array([shares @ model.table[buckets] for buckets, shares in (_unpacked(texts[i]) for i in held)])
    truth, ones = np.array([target[i] for i in held]), np.ones(len(held))

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(sums, ones)[np.arange(len(held)), truth] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    sure = np.sort(model.probabilities(sums, ones).max(axis=1))
    model.reject_below = float(min(0.5, sure[int(most_lost * len(sure))]))
    return model


def predict_language(model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``language``, ``score`` (calibrated probability, 0 to 1) and ``rejected`` for a text.

    A NULL text, or one without a letter, is ``und`` with score 0 and is rejected, and so is a text
    whose best score lies below the model's limit; the latter keeps its best language.
    """
    text = F.col(text) if isinstance(text, str) else text
    names = np.array([*model.languages, UNDETERMINED])

    def values(words: list[bytes]) -> np.ndarray:
        buckets, owner = subword_buckets(words, SIZES, BITS)
        sums = [np.bincount(owner, model.table[buckets, k], len(words)) for k in range(len(model.languages))]
        return np.stack([*sums, np.bincount(owner, minlength=len(words))], axis=1)

    @F.arrow_udf("language string, score double, rejected boolean")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordValues(values)
        for column in texts:
            totals = np.zeros((len(column), len(model.languages) + 1))
            for i, value in enumerate(v for part in slices(column) for v in part):
                for words in word_pieces(value):
                    totals[i] += table.look_up(words).sum(axis=0)
            known = np.array([v.is_valid for v in column], bool)
            if model.languages:
                chances = model.probabilities(totals[:, :-1], totals[:, -1])
                best, score = chances.argmax(axis=1), np.where(known, chances.max(axis=1), 0.0)
            else:
                best, score, known = np.zeros(len(column), int), np.zeros(len(column)), known & False
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.where(known, best, -1)]), pa.array(score), pa.array(~known | (score < model.reject_below))],
                ["language", "score", "rejected"],
            )

    return predict(F.when(text.rlike(r"\p{L}"), text.cast("binary")))
