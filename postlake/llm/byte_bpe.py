"""Byte-level BPE: texts to token ids and back, with the ranks of a public tokenizer.

A split pattern cuts a text into pre-tokens, and each is encoded by itself in two tiers. A minimal
perfect hash gives every vocabulary entry a slot of its own, so one hash and one comparison tell
whether a whole pre-token is a token. The rest start as single bytes in a linked list; a heap yields
the pair of neighbours with the lowest rank, which merge, until no pair is in the vocabulary. A
worker remembers the pre-tokens, and the stretches between spaces, that it has encoded, so each
distinct one takes these steps about once.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.llm.words import WordNumbers, array_slices

# Contractions, words, numbers and symbols with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_REMEMBERED = 300_000

# A space next to other white space, of any script.
_IRREGULAR = r" [\s\pZ\x0b\x1c-\x1f\x{85}]|[\s\pZ\x0b\x1c-\x1f\x{85}] "


class PerfectHash:
    """Maps ``n`` distinct byte strings to the slots 0 to ``n - 1`` without collisions.

    Keys fall into small buckets. The largest bucket goes first: it takes the first displacement
    that puts all its keys into free slots. Buckets of one key take what is left, by slot number.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size, self.buckets = len(keys), max(1, len(keys) // 4)
        digests = self._digests(keys)
        bucket_of = (digests % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket_of, kind="stable")
        edges = np.searchsorted(bucket_of[order], np.arange(self.buckets + 1))
        self.displacements = np.zeros(self.buckets, np.int64)
        free = np.ones(self.size, bool)
        for bucket in np.argsort(edges[:-1] - edges[1:], kind="stable"):
            members = digests[order[edges[bucket] : edges[bucket + 1]]]
            if len(members) < 2:
                break
            start = 0
            while True:
                tries = np.arange(start, start + 64, dtype=np.uint64)
                slots = np.sort(self._slots(members[None, :], tries[:, None]), axis=1)
                good = free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
                if good.any():
                    first = int(good.argmax())
                    self.displacements[bucket], free[slots[first]] = start + first, False
                    break
                start += 64
        alone = np.flatnonzero(np.diff(edges) == 1)
        self.displacements[alone] = -1 - np.flatnonzero(free)

    @staticmethod
    def _digests(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))

    def _slots(self, digests: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        mixed = (digests ^ (displacement * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """A slot for each key; one that was not among the built keys gets any slot."""
        digests = self._digests(keys)
        moved = self.displacements[(digests % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(moved < 0, -1 - moved, self._slots(digests, np.maximum(moved, 0).astype(np.uint64)))


@dataclass(eq=False)
class ByteBpe:
    """A vocabulary of byte strings by rank, which is also the token's id."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        keys = list(self.ranks)
        self.hash = PerfectHash(keys)
        self.by_slot: list[bytes] = [b""] * len(keys)
        for slot, key in zip(self.hash.slots(keys).tolist(), keys, strict=True):
            self.by_slot[slot] = key
        self.tokens = {rank: key for key, rank in self.ranks.items()}
        self.digest = xxhash.xxh64_intdigest(repr((self.pattern, sorted(self.ranks.items()))))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, ByteBpe) and self.digest == other.digest

    def __hash__(self) -> int:
        return self.digest

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file: a base64 token and its rank on every line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The token ids of each pre-token."""
        return [
            [self.ranks[piece]] if self.by_slot[slot] == piece else self.merge(piece)
            for slot, piece in zip(self.hash.slots(pieces).tolist(), pieces, strict=True)
        ]

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals, from single bytes on."""
        rank_of, n = self.ranks.get, len(piece)
        ends = list(range(1, n + 1))  # the part that starts at i ends at ends[i]; 0 once merged away
        before = list(range(-1, n))
        # a heap entry holds the rank, start and end of two neighbours in one number
        heap = [rank << 64 | i << 32 | i + 2 for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            start, end = entry >> 32 & 0xFFFFFFFF, entry & 0xFFFFFFFF
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has merged since
            ends[start], ends[middle] = end, 0
            if end < n:
                before[end] = start
                if (rank := rank_of(piece[start : ends[end]])) is not None:
                    heapq.heappush(heap, rank << 64 | start << 32 | ends[end])
            if (left := before[start]) >= 0 and (rank := rank_of(piece[left:end])) is not None:
                heapq.heappush(heap, rank << 64 | left << 32 | end)
        ids, start = [], 0
        while start < n:
            ids.append(self.ranks[piece[start : ends[start]]])
            start = ends[start]
        return ids


class TokenMemory:
    """Token ids of the stretches seen so far, end to end in one array.

    No pre-token reaches across a lone space that stands between other characters, except that it
    may begin with it. Texts are therefore cut there, Arrow finds the distinct stretches of many
    texts at once, and ``encode_new`` sees only those that this worker hasn't met. A text with other
    white space around its spaces is not cut.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode_new = encode_new
        self.numbers = WordNumbers(MOST_REMEMBERED)
        self.starts, self.ids, self.seen, self.used = np.zeros(1024, np.int64), np.zeros(4096, np.int32), 0, 0

    def _learn(self) -> None:
        found = self.encode_new(self.numbers.new)
        ends = self.used + np.cumsum(list(map(len, found)))
        if self.seen + len(found) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(len(self.starts) + len(found), np.int64)])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(ends[-1], np.int32)])
        self.ids[self.used : ends[-1]] = np.fromiter(chain.from_iterable(found), np.int32, ends[-1] - self.used)
        self.starts[self.seen + 1 : self.seen + 1 + len(found)] = ends
        self.numbers.new = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin; one more entry tells the end."""
        texts = pc.fill_null(texts, "")
        uncut = pc.match_substring_regex(texts, _IRREGULAR)
        cut = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        words, first = cut.flatten().dictionary_encode(), cut.offsets.to_numpy().astype(np.int64)
        first -= first[0]
        # the first stretch of a text has no space in front
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        opening = words.take(pa.array(first[:-1])).dictionary_decode().to_pylist()
        known = np.fromiter(map(self.numbers.__getitem__, [*[f" {word}" for word in distinct], *opening]), np.int64, len(distinct) + len(opening))
        if self.numbers.new:
            self._learn()
        numbers = known[words.indices.to_numpy()]
        numbers[first[:-1]] = known[len(distinct) :]
        starts = self.starts[numbers]
        lengths = self.starts[numbers + 1] - starts
        after = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - after[:-1], lengths) + np.arange(after[-1])]
        self.numbers.settle()
        self.seen = self.numbers.next
        self.used = int(self.starts[self.seen])
        return self._with_uncut(texts, uncut.to_numpy(zero_copy_only=False), ids, after[first])

    def _with_uncut(self, texts: pa.Array, uncut: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not uncut.any():
            return ids, offsets
        lists = np.split(ids, offsets[1:-1])
        found = self.encode_new(texts.filter(pa.array(uncut)).to_pylist())
        for place, some in zip(np.flatnonzero(uncut).tolist(), found, strict=True):
            lists[place] = np.array(some, np.int32)
        return np.concatenate(lists), np.concatenate([[0], np.cumsum([len(some) for some in lists])])


@lru_cache(maxsize=1)
def _remembered(bpe: ByteBpe) -> TokenMemory:
    """What this worker remembers; it outlives the task, as workers serve many."""
    split, known = regex.compile(bpe.pattern), {}

    def encode_new(stretches: list[str]) -> list[list[int]]:
        cut = [split.findall(stretch) for stretch in stretches]
        new = list({piece for pieces in cut for piece in pieces if piece not in known})
        for piece, ids in zip(new, bpe.encode_pieces([piece.encode() for piece in new]), strict=True):
            known[piece] = ids
        found = [known[pieces[0]] if len(pieces) == 1 else [i for piece in pieces for i in known[piece]] for pieces in cut]
        for piece in new[max(0, MOST_REMEMBERED - (len(known) - len(new))) :]:
            del known[piece]
        return found

    return TokenMemory(encode_new)


def _with_end(ids: np.ndarray, offsets: np.ndarray, end: int | None) -> tuple[np.ndarray, np.ndarray]:
    if end is None:
        return ids, offsets
    return np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))


def token_arrays(memory: TokenMemory, texts: Iterator[pa.Array], end: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of some texts after another, each followed by ``end``, with the places where texts begin."""
    for part in (part for column in texts for part in array_slices(column)):
        yield _with_end(*memory.encode(part), end)
    pa.default_memory_pool().release_unused()  # the worker outlives this task


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _bytes_of(tokens: dict[int, bytes], ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The bytes of each text's ids."""
    flat, ends = ids.tolist(), offsets.tolist()
    return [b"".join(map(tokens.__getitem__, flat[start:end])) for start, end in pairwise(ends)]


def encode(bpe: ByteBpe, text: Column | str) -> Column:
    """The token ids of a whole text as an array of ints; none for a NULL or empty text."""

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in token_arrays(_remembered(bpe), texts):
            yield id_lists(*found)

    return ids(F.col(text) if isinstance(text, str) else text)


def decode(bpe: ByteBpe, ids: Column | str) -> Column:
    """The bytes that token ids stand for; empty for NULL. An id outside the vocabulary fails."""
    tokens = bpe.tokens

    @F.arrow_udf("binary")
    def texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in arrays:
            offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy())])
            yield pa.array(_bytes_of(tokens, column.flatten().to_numpy(), offsets), pa.binary())

    return texts(F.col(ids) if isinstance(ids, str) else ids)


def _checked(bpe: ByteBpe, texts: Iterator[pa.Array]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[bytes]]]:
    """Some texts after another with their ids and the bytes that these decode to."""
    memory = _remembered(bpe)
    for part in (part for column in texts for part in array_slices(column)):
        ids, offsets = memory.encode(part)
        yield part, ids, offsets, _bytes_of(bpe.tokens, ids, offsets)


def encode_checked(bpe: ByteBpe, text: Column | str) -> Column:
    """Struct of a text's ``ids``, as by ``encode``, and ``round_trip``: whether they decode to the text again.

    One worker does both, so that a task needs no second one for decoding.
    """

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def checked(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part, ids, offsets, decoded in _checked(bpe, texts):
            same = pc.equal(pc.fill_null(part, "").cast(pa.binary()), pa.array(decoded, pa.binary()))
            yield pa.StructArray.from_arrays([id_lists(ids, offsets), same], ["ids", "round_trip"])

    return checked(F.col(text) if isinstance(text, str) else text)


def encode_digests(bpe: ByteBpe, text: Column | str) -> Column:
    """Struct of a text's ``n_tokens``, ``ids_sha256`` over its decimal ids joined by commas, and ``decoded_sha256``.

    The second digest is that of the bytes that the ids decode to. Only digests leave the worker,
    which makes this the cheap way to compare two encodings of a corpus.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, ids, offsets, decoded in _checked(bpe, texts):
            numbers, ends = ids.tolist(), offsets.tolist()
            joined = [sha256(",".join(map(str, numbers[start:end])).encode()).hexdigest() for start, end in pairwise(ends)]
            columns = [pa.array(np.diff(offsets)), pa.array(joined, pa.string()), pa.array([sha256(x).hexdigest() for x in decoded], pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(F.col(text) if isinstance(text, str) else text)
