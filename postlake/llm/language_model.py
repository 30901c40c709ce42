"""Scoring texts with a log-bilinear language model.

Words fall into classes: each of the most frequent words is one, the end of a text is one, and rare
words share classes by their ending, which tells languages and word forms apart. The number of words
with a class of their own grows with the cube root of the corpus, and the training steps grow with
it. Given the class before, the model predicts a vector by a linear map of that class's embedding; a class's score is
the product of its own vector with the prediction, plus a bias. Training is by noise-contrastive
estimation: tell observed pairs of classes from pairs whose second class is drawn from the overall
counts. The pairs are counted over every training text, and all of the counts train the model. Afterwards matrix products give all
scores, by which each class before is normalised exactly. Within a class a word has its add-one smoothed share, so the
probabilities of all words add up to 1.

The corpus's word counts stay in Spark. Workers hold the ``KNOWN`` most frequent words, or as many as
have a class of their own if these are more; counts of the others reach the texts through a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import slices, word_pieces

ENDINGS = 255  # classes of rare words, from 1; class 0 is the end of a text
OWN = 5  # words with a class of their own, from 1 + ENDINGS, for each unit of the cube root of the corpus's tokens
STEPS = 4  # training steps for each class
KNOWN = 50_000


def _ending(word: bytes) -> int:
    """The class of a word that has none of its own."""
    return 1 + zlib.crc32(word[-2:]) % ENDINGS


def _ending_column(word: str) -> Column:
    return (1 + F.crc32(F.substring(word, -2, 2)) % ENDINGS).cast("int")


class _Classes(dict):
    """Class by word; words outside the table get one by their ending and are not kept."""

    def __missing__(self, word: bytes) -> int:
        return _ending(word)


def _sequences(column: pa.Array, classes: _Classes) -> Iterator[np.ndarray]:
    for text in (t for part in slices(column) for t in part):
        found = [np.fromiter(map(classes.__getitem__, words), np.int64, len(words)) for words in word_pieces(text)]
        yield np.concatenate([*found, np.zeros(1, np.int64)])


def _pair_counts(texts: DataFrame, own: list[bytes], classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes before, classes after and how often they follow each other in the texts.

    A text begins after an end. There are at most as many pairs as the square of the number of classes,
    which grows more slowly than the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Classes({w: i + 1 + ENDINGS for i, w in enumerate(own)})
        for batch in batches:
            line = np.concatenate([np.zeros(1, np.int64), *_sequences(batch.column(0), known)])
            found = pa.array(line[:-1] * classes + line[1:]).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["pair", "n"])

    counts = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    rows = counts.toArrow().sort_by("pair")
    return *np.divmod(rows["pair"].to_numpy(), classes), rows["n"].to_numpy()


@dataclass
class LogBilinear:
    """P(class | class before) is exp(contexts[before] . words[class] + bias[class] - norms[before])."""

    contexts: np.ndarray
    words: np.ndarray
    bias: np.ndarray
    norms: np.ndarray

    def log_chance(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.contexts[before], self.words[after]) + self.bias[after] - self.norms[before]


def _descend(values: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """An Adagrad step on the given rows, which may repeat."""
    touched, where = np.unique(rows, return_inverse=True)
    slope = np.zeros((len(touched), *values.shape[1:]))
    np.add.at(slope, where, slopes)
    squares[touched] += slope**2
    values[touched] -= rate * slope / np.sqrt(squares[touched])


def fit_log_bilinear(before: np.ndarray, after: np.ndarray, counts: np.ndarray, classes: int, width: int = 24, batch: int = 1024, noise: int = 128, rate: float = 0.2) -> LogBilinear:
    """A model of the next class from counts of pairs, in ``STEPS`` steps for each class.

    Each step draws pairs by their counts and one set of noise classes for all of them, and takes an
    Adagrad step. The final scores are normalised over all classes.
    """
    random = np.random.default_rng(11)
    share = np.bincount(after, counts, classes) + 1.0
    share /= share.sum()
    chance, noise_chance, log_noise = counts.cumsum(), share.cumsum(), np.log(noise * share)
    contexts, mixing, words, bias = random.normal(0, 0.1, (classes, width)), np.eye(width), random.normal(0, 0.1, (classes, width)), np.log(share)
    squares = [np.full_like(p, 1e-2) for p in (contexts, mixing, words, bias)]
    steps = STEPS * classes if len(counts) else 0
    for step in range(steps):
        pairs = np.searchsorted(chance, random.random(batch) * chance[-1], "right")
        first, second = before[pairs], after[pairs]
        drawn = np.minimum(np.searchsorted(noise_chance, random.random(noise), "right"), classes - 1)
        context = contexts[first]
        predicted = context @ mixing
        true = (predicted * words[second]).sum(axis=1) + bias[second] - log_noise[second]
        false = predicted @ words[drawn].T + bias[drawn] - log_noise[drawn]
        true_error = (1 / (1 + np.exp(-np.clip(true, -30, 30))) - 1) / batch
        false_error = 1 / (1 + np.exp(-np.clip(false, -30, 30))) / batch
        back = true_error[:, None] * words[second] + false_error @ words[drawn]
        slope, pace, scored = context.T @ back, rate * (1 - step / steps), np.concatenate([second, drawn])
        _descend(contexts, squares[0], first, back @ mixing.T, pace)
        squares[1] += slope**2
        mixing -= pace * slope / np.sqrt(squares[1])
        _descend(words, squares[2], scored, np.concatenate([true_error[:, None] * predicted, false_error.T @ predicted]), pace)
        _descend(bias, squares[3], scored, np.concatenate([true_error, false_error.sum(axis=0)]), pace)
    contexts = contexts @ mixing
    norms = np.zeros(classes)
    for at in range(0, classes, 1024):
        scores = contexts[at : at + 1024] @ words.T + bias
        most = scores.max(axis=1)
        norms[at : at + 1024] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
    return LogBilinear(contexts.astype(np.float32), words.astype(np.float32), bias, norms)


@dataclass
class _Scorer:
    following: LogBilinear
    known: dict[bytes, int]  # a number from 1 for each frequent word
    classes: np.ndarray  # by number; 0 is the end of a text
    within: np.ndarray  # log10 P(word | class)
    base: np.ndarray  # log10 (count + 1)
    spread: np.ndarray  # by class: log10 of what a rare word's count + 1 is divided by

    def score(self, text: bytes | None) -> tuple[int, float, float, list[bytes]]:
        """Number of tokens, log10 P and summed log10 (count + 1), both short of the rare words' counts, and those words."""
        n, model, base, before, rare = 0, 0.0, 0.0, 0, []
        pieces = [*word_pieces(text)]
        for at, words in enumerate(pieces):
            numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
            unseen = np.flatnonzero(numbers < 0)
            classes = self.classes[numbers]
            some = [words[i] for i in unseen.tolist()]
            classes[unseen] = found = np.fromiter(map(_ending, some), np.int64, len(some))
            numbers = numbers[numbers >= 0]
            model += self.within[numbers].sum() - self.spread[found].sum()
            base += self.base[numbers].sum()
            if at == len(pieces) - 1:
                classes = np.append(classes, 0)
                base += self.base[0]
            if len(classes):
                model += self.following.log_chance(np.concatenate([[before], classes[:-1]]), classes).sum() / np.log(10)
                before = int(classes[-1])
            n += len(classes)
            rare += some
        return n, float(model), float(base), rare


def _word_counts(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) over all texts; each task adds up its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch.column(0), 1 << 24)):
            counts: Counter[bytes] = Counter()
            for words in (words for text in part for words in word_pieces(text)):
                counts.update(words)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn_from: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where ``learn_from`` holds. Tokens are words and one end per
    text; a NULL text has only its end. ``n_known`` counts the tokens that occur in the training
    texts, and ``train_tokens`` all tokens there. ``base_score`` is the log10 probability by add-one
    smoothed frequencies alone, ``score`` the model's.
    """
    training = docs.where(learn_from).select(F.col(text_col).cast("binary"))
    counts = _word_counts(training).checkpoint()
    n_texts = training.count()
    stats = {r["class"]: r for r in counts.groupBy(_ending_column("word").alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    tokens = sum(r["n"] for r in stats.values()) + n_texts
    most_own = round(OWN * tokens ** (1 / 3))
    most_known = max(KNOWN, most_own)
    # each task then sends the driver its few frequent words instead of as many as are wanted in all
    share = min(1.0, 1.2 * most_known / max(1, sum(r["words"] for r in stats.values())))
    common = counts.agg(F.percentile_approx("n", 1 - share, 10_000)).first()[0] or 0
    frequent = [(bytes(r["word"]), r["n"]) for r in counts.where(F.col("n") >= common).orderBy(F.desc("n"), "word").limit(most_known).collect()]
    own = [word for word, _ in frequent[:most_own]]
    n_classes = 1 + ENDINGS + len(own)
    distinct = sum(r["words"] for r in stats.values()) + (n_texts > 0)

    spread = np.ones(1 + ENDINGS)
    for number, r in stats.items():
        spread[number] += r["n"] + r["words"]
    for word, n in frequent[: len(own)]:
        spread[_ending(word)] -= n + 1
    base = np.log10(np.array([n_texts, *(n for _, n in frequent)], float) + 1)
    rest = np.array([_ending(word) for word, _ in frequent[len(own) :]], np.int64)
    classes = np.concatenate([[0], np.arange(1 + ENDINGS, n_classes), rest])
    spread = np.log10(spread)
    within = np.zeros(len(base))
    within[1 + len(own) :] = base[1 + len(own) :] - spread[rest]
    scorer = _Scorer(
        following=fit_log_bilinear(*_pair_counts(training, own, n_classes), n_classes),
        known={word: i + 1 for i, (word, _) in enumerate(frequent)},
        classes=classes,
        within=within,
        base=base,
        spread=spread,
    )

    @F.arrow_udf("n long, model double, base double, rare array<binary>")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (part for column in texts for part in slices(column)):
            n, model, summed, rare = zip(*map(scorer.score, part), strict=True)
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(model), pa.array(summed), pa.array(rare, pa.list_(pa.binary()))], ["n", "model", "base", "rare"])

    scored = (
        docs.select(F.col(id_col), F.monotonically_increasing_id().alias("_row"), score(F.col(text_col).cast("binary")).alias("_s"))
        .select(id_col, "_row", "_s.*")
        .checkpoint()
    )
    rare = scored.select("_row", F.explode("rare").alias("word")).join(counts.withColumnRenamed("n", "_c"), "word")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.col("_c") + 1)).alias("_more"), F.count(F.lit(1)).alias("_found"))
    more, found = F.coalesce("_more", F.lit(0.0)), F.coalesce("_found", F.lit(0))
    return scored.join(rare, "_row", "left").select(
        id_col,
        F.col("n").alias("n_tokens"),
        (F.col("n") - F.size("rare") + found - F.lit(int(n_texts == 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n") * F.lit(float(np.log10(tokens + distinct + 1)))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
