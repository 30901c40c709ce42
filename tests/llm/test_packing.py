"""Packing: plans against exhaustive search, and packed sequences against the documents' own ids."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import lru_cache

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from postlake.llm import packing

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def _fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The optimum by trying every sequence for every piece."""

    @lru_cache(maxsize=None)
    def search(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        tried = [search(left[1:], tuple(sorted((*rooms[:i], room - left[0], *rooms[i + 1 :])))) for i, room in enumerate(rooms) if room >= left[0]]
        return min([*tried, search(left[1:], tuple(sorted((*rooms, capacity - left[0]))))])

    return search(tuple(sorted(lengths, reverse=True)), ())


def test_plans_hold_every_piece_and_are_optimal():
    pick = random.Random(3)
    for _ in range(150):
        capacity = pick.choice([10, 20, 31])
        lengths = tuple(pick.choices(range(1, capacity + 1), weights=range(capacity, 0, -1), k=pick.randint(1, 9)))
        plan = packing.plan_sequences(Counter(lengths), capacity)
        held = Counter()
        for inside, times in plan:
            assert sum(inside) <= capacity and times > 0
            held.update({length: n * times for length, n in Counter(inside).items()})
        assert held == Counter(lengths)
        assert sum(n for _, n in plan) == _fewest(lengths, capacity)
    hard = {3: 40, 2: 40}  # best-fit decreasing needs a sequence more
    assert sum(n for _, n in packing.best_fit({3: 4, 2: 4}, 10)) == 3 and sum(n for _, n in packing.plan_sequences({3: 4, 2: 4}, 10)) == 2
    assert sum(n for _, n in packing.plan_sequences(hard, 10)) == 20
    assert packing.plan_sequences({}, 10) == []


def test_packed_documents_are_whole(spark):
    words = "la me ri to su ka"
    texts = [None, "", " ", *(" ".join(random.Random(i).choices(words.split(), k=i * i)) for i in range(45)), "ka" * 9000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2), (7, "twice", 3), (7, "twice", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(5)
    with open(TOKENIZER, encoding="utf-8") as file:
        pieces = packing.cut_documents(docs, file.read(), capacity=128, end=0)
    placed = packing.pack_pieces(pieces.withColumn("offset", F.lit("replaced")), capacity=128)
    found, public = placed.collect(), tokenizers.Tokenizer.from_file(TOKENIZER)
    parts = {}
    for r in sorted(found, key=lambda r: (r.doc_id or -1, r.piece)):
        assert len(r.ids) == 4 * r.length and r.length <= 128 and (r.piece == 0 or r.length == 128)
        parts.setdefault(r.doc_id, []).append(r)
    for doc_id, text, _ in rows:
        if doc_id != 7:
            ids = b"".join(bytes(r.ids) for r in parts[doc_id])
            assert np.frombuffer(ids, "<u4").tolist() == [*public.encode(text or "").ids, 0]
            assert [r.start for r in parts[doc_id]] == np.cumsum([0, *(r.length for r in parts[doc_id])])[:-1].tolist()
    sequences = {r.sequence_id: bytes(r.ids) for r in packing.packed_sequences(placed).collect()}
    for r in found:  # no gap and no overlap: every piece is where it says, and the lengths add up
        assert sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
    assert sum(map(len, sequences.values())) == 4 * sum(r.length for r in found)
    assert len(sequences) == -(-sum(r.length for r in found) // 128)


def test_nothing_to_pack(spark):
    none = spark.createDataFrame([], "doc_id long, length long")
    assert packing.pack_pieces(none, capacity=8).columns == ["doc_id", "length", "sequence_id", "offset"]
    assert packing.pack_pieces(none, capacity=8).isEmpty()
