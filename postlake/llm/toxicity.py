"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``i d i o t`` or ``idiiiot``. Such a token is read as a noisy
channel's output: every symbol may stand for the letters it resembles or for nothing, a repeated
letter for one, and a gap between lone characters for no gap. Viterbi search finds the likeliest
reading under a character trigram model of the corpus. The restored words are then scored.

A byte n-gram speaks for toxicity by how many toxic texts hold it for each clean one, and a word by
its worst n-gram. That ratio does not depend on how common a language is, so insults of rare languages
count as much. A text is judged by its three worst words together and by its length, since long texts
hold odd words by chance; a logistic curve, fitted on texts kept out of the ratios, gives the
probability. Both use a sample of at most about ``per_class`` toxic texts and four times as many
clean ones. The character model counts every text of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import WordValues, slices, subword_buckets, word_pieces

SIZES = (4, 6, 8)
BITS = 62
WORST = 3  # words that a text is judged by
SHORT = 30  # words; below that, length hardly matters

# Letters that a symbol may stand for. Any other symbol stands for nothing.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
# Costs, in nats: a symbol read as a letter, such a symbol passed over, a repeated letter merged, and a
# gap between lone characters kept.
AS_LETTER, PASSED_OVER, MERGED, KEPT_GAP = 0.5, 5.0, 0.7, 3.0

SYMBOLS = 28  # a word's edge, a to z, any other letter
_EDGE, _OTHER = 0, SYMBOLS - 1
_CODE = bytes(
    b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else _OTHER if b >= 128 else _EDGE for b in range(256)
)
_PLAIN = re.compile(rb"[a-z\x80-\xff]+")
_TRIPLE = re.compile(rb"([a-z])\1\1")
_DOUBLE = re.compile(rb"([a-z])\1")
_RUN = re.compile(r"(.)\1{3,}", re.DOTALL)
_AROUND = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in LOOKS_LIKE)


@dataclass
class ToxicityModel:
    letters: np.ndarray  # -log P(symbol | the two before), by code
    grams: np.ndarray  # sorted n-gram hashes
    evidence: np.ndarray
    slopes: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))  # of the evidence and the log of the length
    offset: float = 0.0


def count_letters(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """-log P of each symbol after each pair, counted over every text, add-one smoothed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                codes = np.frombuffer(b"  ".join(x or b"" for x in part).translate(_CODE), np.uint8).astype(np.int32)
                total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["symbols", "n"])

    counts = np.ones(SYMBOLS**3)
    rows = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "symbols long, n long")
    for row in rows.groupBy("symbols").agg(F.sum("n").alias("n")).collect():
        counts[row["symbols"]] += row["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(letters: np.ndarray, token: str) -> str:
    """The likeliest plain reading of a disguised token; spaces in it may be kept or dropped."""
    best = {(_EDGE, _EDGE, ""): (0.0, "")}  # by the last two codes and the last letter
    for char in f"{token} ":
        after: dict[tuple[int, int, str], tuple[float, str]] = {}

        def reach(state: tuple[int, int, str], cost: float, text: str, after: dict = after) -> None:
            if state not in after or cost < after[state][0]:
                after[state] = (cost, text)

        for (one, two, last), (cost, text) in best.items():
            if char == " ":
                reach((two, _EDGE, ""), cost + KEPT_GAP + letters[one, two, _EDGE], f"{text} ")
                reach((one, two, last), cost, text)
            elif char.isalpha():
                code = ord(char) - 96 if "a" <= char <= "z" else _OTHER
                reach((two, code, char), cost + letters[one, two, code], text + char)
                if char == last:
                    reach((one, two, last), cost + MERGED, text)
            else:
                reach((one, two, last), cost + (PASSED_OVER if char in LOOKS_LIKE else 0.0), text)
                for letter in LOOKS_LIKE.get(char, ""):
                    code = ord(letter) - 96
                    reach((two, code, letter), cost + AS_LETTER + letters[one, two, code], text + letter)
                    if letter == last:
                        reach((one, two, last), cost + MERGED, text)
        best = after
    return min(best.values())[1].strip()


def _readings(letters: np.ndarray, word: bytes) -> list[bytes]:
    """The word itself if it is spelt plainly, without the punctuation around it; else its restored form.

    A plain word with a doubled letter may be either, so it has both. Numbers stay as they are. Long
    runs of one character are shortened first, and long words are restored in overlapping parts.
    """
    core = word.strip(_AROUND)
    plain = _PLAIN.fullmatch(core) and not _TRIPLE.search(core)
    if plain and not _DOUBLE.search(core):
        return [core]
    text = _RUN.sub(r"\1\1\1", core.decode("utf-8", "replace"))
    if not plain and not any("a" <= c <= "z" or c in LOOKS_LIKE and not c.isdigit() for c in text):
        return [core]
    parts = [text[at : at + 64] for at in range(0, max(1, len(text) - 16), 48)]
    return [*([core] if plain else []), *(restore(letters, part).encode() for part in parts)]


def _spaced_out(words: list[bytes], alone: np.ndarray) -> Iterator[str]:
    """Runs of three or more words of one character, joined by spaces."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], alone, [0]])))
    for start, end in edges.reshape(-1, 2):
        for at in range(start, end, 60) if end - start >= 3 else ():
            yield b" ".join(words[at : min(end, at + 64)]).decode("utf-8", "replace")


def _restored_words(letters: np.ndarray, text: bytes) -> list[bytes]:
    """The distinct words of a text after restoring disguised ones."""
    out: set[bytes] = set()
    for words in word_pieces(text):
        out.update(reading for w in set(words) for reading in _readings(letters, w))
        alone = np.fromiter((len(w) == 1 or len(w) < 4 and len(w.decode("utf-8", "replace")) == 1 for w in words), np.int8, len(words))
        for run in _spaced_out(words, alone):
            out.update(restore(letters, run).encode().split())
    return sorted(out)


def _text_evidence(model: ToxicityModel, column: pa.Array, table: WordValues) -> tuple[np.ndarray, np.ndarray]:
    """The summed evidence of each text's ``WORST`` worst different words, and its number of words."""
    evidence, sizes = np.zeros(len(column)), np.zeros(len(column), np.int64)
    for i, text in enumerate(t for part in slices(column) for t in part):
        worst: dict[bytes, float] = {}
        for words in word_pieces(text):
            sizes[i] += len(words)
            values = table.look_up(words)
            worst.update((words[at], values[at, 0]) for at in np.flatnonzero(values[:, 0]))
            if values[:, 1].sum() >= 3:
                for run in _spaced_out(words, values[:, 1].astype(np.int8)):
                    found = restore(model.letters, run).encode().split()
                    worst.update((w, x) for w, x in zip(found, _evidence(model, found), strict=True) if x)
            worst = dict(sorted(worst.items(), key=lambda item: (-item[1], item[0]))[:WORST])
        evidence[i] = sum(worst.values())
    return evidence, sizes


def _evidence(model: ToxicityModel, words: list[bytes]) -> np.ndarray:
    out = np.zeros(len(words))
    if len(model.grams):
        grams, owner = subword_buckets(words, SIZES, BITS)
        at = np.minimum(np.searchsorted(model.grams, grams), len(model.grams) - 1)
        hit = model.grams[at] == grams
        np.maximum.at(out, owner[hit], model.evidence[at[hit]])
    return out


def _word_table(model: ToxicityModel) -> WordValues:
    def make(words: list[bytes]) -> np.ndarray:
        alone = [len(w) == 1 or len(w) < 4 and len(w.decode("utf-8", "replace")) == 1 for w in words]
        readings = [_readings(model.letters, w) for w in words]
        worst = np.zeros(len(words))
        np.maximum.at(worst, np.repeat(np.arange(len(words)), [*map(len, readings)]), _evidence(model, [x for some in readings for x in some]))
        return np.stack([worst, np.array(alone, float)], axis=1)

    return WordValues(make)


def _evidence_of(model: ToxicityModel, text: Column) -> Column:
    @F.arrow_udf("evidence double, words long")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _word_table(model)
        for column in texts:
            evidence, sizes = _text_evidence(model, column, table)
            yield pa.StructArray.from_arrays([pa.array(evidence), pa.array(sizes)], ["evidence", "words"])

    return found(text.cast("binary"))


def fit_toxicity_model(
    corpus: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    label_col: str = "toxic",
    per_class: int = 1500,
    most_grams: int = 100_000,
) -> ToxicityModel:
    """Fit on texts of ``corpus`` whose id has a 0 or 1 in ``labels``; other labels and NULLs are skipped.

    An id labelled both ways counts as toxic. ``per_class`` bounds the sample's toxic texts, four times that its clean ones, and
    ``most_grams`` the n-grams that carry evidence. Without labelled texts every score is 0.5 or less.
    """
    letters = count_letters(corpus, text_col)
    known = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).cast("int").alias("_toxic"))
    )
    sizes = {r["_toxic"]: r["n"] for r in known.groupBy("_toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    part = F.when(F.col("_toxic") == 1, F.lit(per_class / sizes.get(1, 1))).otherwise(F.lit(4 * per_class / sizes.get(0, 1)))
    picked = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < part * 1_000_000).limit(8 * per_class)
    sample = (
        corpus.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(picked), "_id")  # at most 8 * per_class rows
        .where(F.col("_text").isNotNull())
        .dropDuplicates(["_text"])
        .select("_toxic", F.col("_text").cast("binary").alias("_text"), (F.pmod(F.xxhash64("_text"), F.lit(4)) == 0).alias("_kept_out"))
        .checkpoint()
    )

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[list[np.ndarray]] = [[], []]
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held[toxic].append(np.unique(subword_buckets(_restored_words(letters, text), SIZES, BITS)[0]))
            for toxic in (0, 1):
                seen, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held[toxic]]), return_counts=True)
                columns = [pa.array(seen), pa.array(n * toxic), pa.array(n * (1 - toxic))]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "toxic", "clean"])

    n = {(r["_toxic"], r["_kept_out"]): r["n"] for r in sample.groupBy("_toxic", "_kept_out").agg(F.count(F.lit(1)).alias("n")).collect()}
    # clean texts that each clean one of the sample stands for, if each toxic one stands for itself
    rate = sizes.get(0, 1) / max(1, n.get((0, False), 0)) * n.get((1, False), 0) / sizes.get(1, 1)
    evidence = F.log1p(F.col("toxic") / (F.col("clean") * F.lit(rate) + 1))
    rows = (
        sample.where(~F.col("_kept_out"))
        .select("_toxic", "_text")
        .mapInArrow(grams, "gram long, toxic long, clean long")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("gram", evidence.alias("evidence"))
        .where(F.col("evidence") > 1)
        .orderBy(F.desc("evidence"), "gram")
        .limit(most_grams)
        .toArrow()
        .sort_by("gram")
    )
    model = ToxicityModel(letters, rows["gram"].to_numpy(), rows["evidence"].to_numpy())
    kept_out = sample.where("_kept_out").select("_toxic", _evidence_of(model, F.col("_text")).alias("found")).select("_toxic", "found.*").toArrow()
    truth = kept_out["_toxic"].to_numpy().astype(float)
    if 0 < truth.sum() < len(truth):
        features = np.stack([kept_out["evidence"].to_numpy(), np.log(kept_out["words"].to_numpy() + SHORT)], axis=1)
        model.slopes, model.offset = _fit_curve(features, truth, sizes)
    else:
        model.offset = -WORST * np.log1p(max(2, len(truth) + n.get((1, False), 0)))
    return model


def _fit_curve(features: np.ndarray, truth: np.ndarray, sizes: dict[int, int]) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, weighted to the labels' true shares."""
    weight = np.where(truth == 1, sizes[1] / truth.sum(), sizes[0] / (1 - truth).sum())
    weight /= weight.mean()
    middle = features.mean(axis=0)
    x, beta = np.column_stack([features - middle, np.ones(len(truth))]), np.zeros(features.shape[1] + 1)
    ridge = np.diag([0.05] * features.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - truth)) + ridge @ beta
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        beta -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return beta[:-1], float(beta[-1] - beta[:-1] @ middle)


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """The probability, 0 to 1, that a text is toxic; a NULL or empty text scores as one without words."""
    found = _evidence_of(model, F.col(text) if isinstance(text, str) else text)
    by_evidence, by_length = map(float, model.slopes)
    return 1 / (1 + F.exp(-(found["evidence"] * by_evidence + F.log(found["words"] + SHORT) * by_length + F.lit(float(model.offset)))))
