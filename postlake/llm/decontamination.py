"""Finding benchmark items in a training corpus.

The items form a BM25 inverted index, and every passage of every text is a query against it. A
passage spans twice the longest item and passages overlap by half, so a copied item lies whole in
one of them. Word rarity comes from the corpus: in how many texts a word occurs. An item's weights
are scaled to add up to 1, so a passage that holds all its words scores 1 whatever the item's length.

Block-max WAND retrieves every item that reaches the threshold. The index keeps the largest weight
of each word in each block of items. Their sum over a passage's words, taken for all passages and
blocks at once, rules out nearly all blocks; within a block that stays, cursors over the words'
postings skip the items that cannot get there. Candidates then have to overlap: enough five-word
shingles of the question, and of the answer, must occur in the passage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import slices, word_pieces

K1, B = 1.2, 0.75
BLOCKS = 64
ITEMS_PER_INDEX = 5_000
SHINGLE = 5

# Punctuation and control characters separate words; letters, digits and bytes above 127 form them.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SENTENCE_END = r"(?s)^(.*[.!?])\s+(\S.*)$"

HITS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, at_word: long>>"


def question_and_answer(items: DataFrame, text_col: str = "text", id_col: str = "item_id") -> DataFrame:
    """(item_id, question, answer) of items stored as one text: the last sentence is the answer.

    A text of one sentence is all question; its answer is empty.
    """
    text = F.col(text_col)
    several = text.rlike(_SENTENCE_END)
    return items.select(
        F.col(id_col).cast("long").alias("item_id"),
        F.when(several, F.regexp_extract(text, _SENTENCE_END, 1)).otherwise(text).alias("question"),
        F.when(several, F.regexp_extract(text, _SENTENCE_END, 2)).otherwise("").alias("answer"),
    )


def _lower(text: str) -> Column:
    """Lower case in every script, as bytes."""
    return F.lower(text).cast("binary")


def _words(text: bytes | None) -> list[bytes]:
    return [w for words in word_pieces(text and text.translate(_WORDS_ONLY)) for w in words]


def _numbers(vocabulary: dict[bytes, int], text: bytes | None) -> np.ndarray:
    """Word numbers of a text, 0 for words outside the vocabulary."""
    found = [
        np.fromiter(map(vocabulary.get, words, repeat(0)), np.int32, len(words))
        for words in word_pieces(text and text.translate(_WORDS_ONLY))
    ]
    return found[0] if len(found) == 1 else np.concatenate(found)


def _overlap(part: list[int], passage: set[tuple[int, ...]], words: list[int]) -> float:
    """The share of a part's shingles that the passage holds; a shorter part must occur as a whole."""
    if len(part) < SHINGLE:
        n = len(part)
        return float(any(words[i : i + n] == part for i in range(len(words) - n + 1)))
    shingles = {tuple(part[i : i + SHINGLE]) for i in range(len(part) - SHINGLE + 1)}
    return len(shingles & passage) / len(shingles)


@dataclass
class ItemIndex:
    ids: list[int]
    vocabulary: dict[bytes, int]
    questions: list[list[int]]
    answers: list[list[int]]
    longest: int
    starts: list[int]  # postings of word w: from starts[w] up to starts[w + 1], by ascending item
    items: list[int]
    weights: list[float]
    block: int  # items in a block
    tops: np.ndarray  # largest weight of each word (row) in each block (column); row 0 is zero

    @classmethod
    def build(cls, rows: list[tuple[int, bytes | None, bytes | None]], texts_with: dict[bytes, int], n_texts: int) -> ItemIndex:
        """``texts_with``: the number of the corpus's texts that hold a word."""
        vocabulary: dict[bytes, int] = {}
        parts = []
        for item, *texts in rows:
            words = [_words(t) for t in texts]
            if words[0] or words[1]:
                parts.append((item, *([vocabulary.setdefault(w, len(vocabulary) + 1) for w in part] for part in words)))
        rarity = {number: math.log(1 + (n_texts - (n := texts_with.get(word, 0)) + 0.5) / (n + 0.5)) for word, number in vocabulary.items()}
        lengths = [len(q) + len(a) for _, q, a in parts]
        usual = sum(lengths) / max(1, len(lengths))
        postings: list[list[tuple[int, float]]] = [[] for _ in range(len(vocabulary) + 1)]
        for at, (_, question, answer) in enumerate(parts):
            both = question + answer
            damp = K1 * (1 - B + B * len(both) / usual)
            weight = {w: rarity[w] * (K1 + 1) * (n := both.count(w)) / (n + damp) for w in set(both)}
            total = sum(weight.values())
            for w, value in weight.items():
                postings[w].append((at, value / total))
        starts = np.concatenate([[0], np.cumsum([len(p) for p in postings])]).tolist()
        block = max(1, -(-len(parts) // BLOCKS))
        tops = np.zeros((len(postings), -(-len(parts) // block) or 1), np.float32)
        for w, posted in enumerate(postings):
            for item, value in posted:
                tops[w, item // block] = max(tops[w, item // block], value)
        return cls(
            ids=[p[0] for p in parts],
            vocabulary=vocabulary,
            questions=[p[1] for p in parts],
            answers=[p[2] for p in parts],
            longest=max(lengths, default=1),
            starts=starts,
            items=[item for p in postings for item, _ in p],
            weights=[value for p in postings for _, value in p],
            block=block,
            tops=tops,
        )

    def reaching(self, words: list[int], threshold: float, block: int) -> dict[int, float]:
        """The items of a block whose summed weight over ``words`` reaches ``threshold``, by position."""
        items, end = self.items, (block + 1) * self.block
        tops = self.tops[words, block].tolist()
        cursors = []  # next item, its posting, where the word's postings end, the word's largest weight here
        for word, top in zip(words, tops, strict=True):
            if top:
                at = bisect_left(items, block * self.block, self.starts[word], self.starts[word + 1])
                cursors.append([items[at], at, self.starts[word + 1], top])
        found: dict[int, float] = {}
        while True:
            cursors.sort()
            bound = 0.0
            for pivot, _, _, top in cursors:
                bound += top
                if pivot >= end or bound >= threshold:
                    break
            else:
                return found
            if pivot >= end:
                return found
            if cursors[0][0] == pivot:
                score = sum(self.weights[at] for item, at, _, _ in cursors if item == pivot)
                if score >= threshold:
                    found[pivot] = score
                target = pivot + 1
            else:
                target = pivot
            for cursor in cursors:
                if cursor[0] >= target:
                    break
                cursor[1] = bisect_left(items, target, cursor[1], cursor[2])
                cursor[0] = items[cursor[1]] if cursor[1] < cursor[2] else end

    def search(self, texts: list[bytes | None], threshold: float, least_overlap: float) -> list[list[dict]]:
        """The items that each text holds, with the best passage of each."""
        numbers = [_numbers(self.vocabulary, t) for t in texts]
        span = self.longest
        parts = [max(1, -(-len(n) // span)) + 1 for n in numbers]  # one empty part keeps texts apart
        first = np.concatenate([[0], np.cumsum(parts)])
        part_of = np.concatenate([first[i] + np.arange(len(n)) // span for i, n in enumerate(numbers)]).astype(np.int64)
        words = np.concatenate(numbers).astype(np.int64)
        size = len(self.tops)
        distinct = np.unique((part_of * size + words)[words > 0])
        part_of, words = np.divmod(distinct, size)
        bounds = np.zeros((first[-1] + 1, self.tops.shape[1]), np.float32)
        if len(words):
            starts = np.flatnonzero(np.diff(part_of, prepend=-1))
            bounds[part_of[starts]] = np.add.reduceat(self.tops[words], starts, axis=0)
        results: list[list[dict]] = [[] for _ in texts]
        limit = threshold - 1e-5
        for part, block in np.argwhere(bounds[:-1] + bounds[1:] >= limit).tolist():
            low, high = np.searchsorted(part_of, [part, part + 2])
            hits = self.reaching(np.unique(words[low:high]).tolist(), limit, block)
            if not hits:
                continue
            text = int(np.searchsorted(first, part, "right")) - 1
            at = int(part - first[text]) * span
            passage = numbers[text][at : at + 2 * span].tolist()
            shingles = {tuple(passage[i : i + SHINGLE]) for i in range(len(passage) - SHINGLE + 1)}
            for item, score in hits.items():
                overlaps = [_overlap(p[item], shingles, passage) for p in (self.questions, self.answers)]
                if min(overlaps) >= least_overlap:
                    results[text].append(dict(zip(("item_id", "score", "question_overlap", "answer_overlap", "at_word"), (self.ids[item], min(1.0, score), *overlaps, at), strict=True)))
        for text, hits in enumerate(results):
            best: dict[int, dict] = {}
            for hit in sorted(hits, key=lambda h: (-h["question_overlap"] - h["answer_overlap"], -h["score"], h["at_word"])):
                best.setdefault(hit["item_id"], hit)
            results[text] = [best[i] for i in sorted(best)]
        return results


def _texts_with(corpus: DataFrame, text_col: str, words: list[bytes]) -> tuple[dict[bytes, int], int]:
    """How many texts hold each of ``words``, and how many texts there are."""
    vocabulary = {w: i + 1 for i, w in enumerate(words)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for text in (t for part in slices(batch.column(0)) for t in part):
                present = np.zeros(len(words) + 1, bool)
                present[_numbers(vocabulary, text)] = True
                present[0] = True
                total += present
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    rows = corpus.select(_lower(text_col)).mapInArrow(count, "word long, n long")
    counts = {r["word"]: r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {words[i - 1]: n for i, n in counts.items() if i}, counts.get(0, 0)


def leaked_items(
    corpus: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    threshold: float = 0.5,
    least_overlap: float = 0.8,
) -> Column:
    """An array column for ``corpus``: the benchmark items that each text holds.

    ``items`` has ``item_id``, ``question`` and ``answer``. Each hit gives the item, its BM25 score
    as a share of the item's own, both overlaps, and the first word of the passage. A NULL or empty
    text, and an item without words, match nothing. Items are indexed ``ITEMS_PER_INDEX`` at a
    time, which bounds what a worker receives.
    """
    n = items.count()
    shards = max(1, -(-n // ITEMS_PER_INDEX))
    found = []
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard)
        texts = part.where("item_id IS NOT NULL").select("item_id", _lower("question"), _lower("answer")).distinct().collect()
        rows = sorted((r[0], bytes(r[1] or b""), bytes(r[2] or b"")) for r in texts)
        words = sorted({w for _, *both in rows for t in both for w in _words(t)})
        index = ItemIndex.build(rows, *_texts_with(corpus, text_col, words))
        found.append(_search(index, threshold, least_overlap)(_lower(text_col)))
    return F.concat(*found)


def _search(index: ItemIndex, threshold: float, least_overlap: float):
    @F.arrow_udf(HITS)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64()), ("at_word", pa.int64())]))
        for column in texts:
            yield pa.array([hits for part in slices(column) for hits in index.search(part, threshold, least_overlap)], kind)

    return search
