"""Compact token files: ids in document order, Huffman-coded, readable block by block.

Ids are counted over the whole corpus, and the counts give a canonical prefix code of limited length,
which its code lengths describe completely. Documents are then sorted by id and coded in blocks of
whole documents, each a row of a Parquet table that holds

* ``part`` and ``block``, its place: parts are ranges of document ids, blocks count within one;
* ``before`` and ``n_tokens``: ids ahead of it in its part, and ids in it;
* ``doc_ids`` and ``lengths``: its documents and the number of ids of each;
* ``checkpoints``: the bit at which every 256th id of a document starts, its first one included;
* ``payload``: the codes one after another, most significant bit first, in 32-bit words.

A second table, ``lengths``, holds the code lengths. A reader looks the next bits up in one table to
get an id and its length, and follows all checkpoints of a block side by side.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from postlake.llm.byte_bpe import SPLIT_PATTERN, TokenMemory, id_lists, token_arrays

MOST_BITS = 16  # more if the corpus has more distinct ids than that many bits can tell apart
CHECKPOINT = 256
BLOCK_TOKENS = 1 << 18
LONG_STRETCH = 500

BLOCKS = "part int, block int, before long, n_tokens long, doc_ids array<long>, lengths array<int>, checkpoints array<long>, payload binary"


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself, or the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (byte for byte in range(256) if byte not in shown)
    return {**{chr(byte): byte for byte in shown}, **{chr(256 + i): byte for i, byte in enumerate(hidden)}}


@lru_cache(maxsize=1)
def token_memory(definition: str) -> TokenMemory:
    """What a worker remembers of a byte-level tokenizer, given by its JSON definition.

    Short stretches without white space inside go to a second library, which gives the same ids from
    the same vocabulary in a fifth of the time. It can't take long runs of white space.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer, alphabet = Tokenizer.from_str(definition), _byte_alphabet()
    tokenizer.encode_special_tokens = True
    ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    quick = Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode_new(texts: list[str]) -> list[list[int]]:
        if max(map(len, texts)) > LONG_STRETCH:
            return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return list(map(quick, texts))

    return TokenMemory(encode_new)


def tokenize(path: str, text: Column | str, end: int) -> Column:
    """Ids of a text by the byte-level tokenizer file at ``path``, then ``end``. NULL counts as empty."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in token_arrays(token_memory(definition), texts, end):
            yield id_lists(*found)

    return ids(F.col(text) if isinstance(text, str) else text)


def tokenize_short(path: str, text: Column | str, end: int) -> Column:
    """As ``tokenize``, with a text's ids as little-endian 16-bit integers in one binary value.

    Half as large to store and to hand to workers. An id above 65,535 fails.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("binary")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found, offsets in token_arrays(token_memory(definition), texts, end):
            if found.max(initial=0) > 0xFFFF:
                raise ValueError("the vocabulary has ids that need more than 16 bits")
            places = pa.py_buffer((offsets * 2).astype(np.int32))
            yield pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, places, pa.py_buffer(found.astype("<u2"))])

    return ids(F.col(text) if isinstance(text, str) else text)


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``most`` bits, 0 for ids that don't occur (package-merge).

    More than ``2 ** most`` ids get as many bits as it takes to tell them apart.
    """
    used = np.flatnonzero(counts)
    if len(used) < 2:
        return (counts > 0).astype(np.uint8)
    most = max(most, (len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    level, real = weights, [np.ones(len(order), bool)]
    for _ in range(most - 1):  # pair the last level's entries and merge the pairs with single ids again
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        level = both[place]
        real.append(place < len(order))
    lengths, take = np.zeros(len(counts), np.uint8), 2 * len(order) - 2
    for single in reversed(real):  # an id gains a bit on each level where it is among the cheapest
        n = int(single[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; each continues from the last."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes, unused = np.zeros(len(lengths), np.int64), int(lengths.max(initial=0)) - lengths[order].astype(np.int64)
    steps = 1 << unused
    codes[order] = (np.cumsum(steps) - steps) >> unused
    return codes


def pack(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of documents of ``sizes`` ids each, and the bits at which every ``CHECKPOINT``-th id of one starts."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts, words = ends - size, int(size.sum() + 31) >> 5
    word, shift = starts >> 5, 64 - (starts & 31) - size
    placed = codes[ids].astype(np.uint64) << shift.astype(np.uint64)
    # codes never overlap, so adding them up sets each bit once
    high = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), words + 1)
    low = np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), words + 1)
    marked = (np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) % CHECKPOINT == 0
    return (high + low)[:words].astype(np.uint64).astype(">u4").tobytes(), starts[marked]


def unpack(payload: bytes, checkpoints: np.ndarray, sizes: np.ndarray, by_code: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of a block's documents, of ``sizes`` ids each; ``by_code`` has the id for all bits that may come next."""
    bits, pieces = len(by_code).bit_length() - 1, -(-sizes // CHECKPOINT)
    stretches = np.full(len(checkpoints), CHECKPOINT)
    filled = pieces > 0
    stretches[np.cumsum(pieces)[filled] - 1] = (sizes[filled] - 1) % CHECKPOINT + 1
    longest_first = np.argsort(-stretches, kind="stable")
    left, at = stretches[longest_first], checkpoints[longest_first]
    data = np.frombuffer(payload + bytes(8), ">u4").astype(np.uint64)
    ids = np.zeros((len(checkpoints), CHECKPOINT), np.int32)
    for step in range(int(stretches.max(initial=0))):
        at = at[: np.searchsorted(-left, -step)]  # the other stretches have ended
        word = at >> 5
        window = (data[word] << np.uint64(32) | data[word + 1]) >> (64 - bits - (at & 31)).astype(np.uint64)
        found = by_code[(window & np.uint64(len(by_code) - 1)).astype(np.int64)]
        ids[longest_first[: len(at)], step] = found
        at = at + lengths[found]
    return ids[np.arange(CHECKPOINT) < stretches[:, None]]


def _make_room() -> None:
    """Give back what a worker keeps after tokenizing, since it lives on and codes the ids next."""
    token_memory.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def _sizes(ids: pa.Array) -> np.ndarray:
    """How many ids each row has, as an array of ints or 16-bit integers in a binary value."""
    short = pa.types.is_binary(ids.type)
    sizes = (pc.binary_length(ids) if short else pc.list_value_length(ids)).fill_null(0).to_numpy().astype(np.int64)
    return sizes >> 1 if short else sizes


def _flat(ids: pa.Array) -> np.ndarray:
    """The ids of all rows one after another."""
    if not pa.types.is_binary(ids.type):
        return ids.flatten().to_numpy()
    _, places, data = ids.buffers()
    start, stop = np.frombuffer(places, np.int32)[[ids.offset, ids.offset + len(ids)]] if len(ids) else (0, 0)
    return np.frombuffer(data or b"", np.uint8)[start:stop].view("<u2")


def _by_size(batch: pa.RecordBatch, ids: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in parts whose last column holds about as many ``ids``, and one row at least."""
    ends = np.cumsum(_sizes(batch.column(-1)))
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + ids, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def write_token_files(documents: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids") -> None:
    """Write the ids of ``documents`` in ascending order of ``id_col``.

    Each row has an array of non-negative ints or the binary value of ``tokenize_short``.

    Rows with equal ids come in order of their length and content; rows without one come first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _make_room()
        total = np.zeros(1, np.int64)
        for part in (part for batch in batches for part in _by_size(batch, BLOCK_TOKENS)):
            some = np.bincount(_flat(part.column(0)))
            total = np.pad(total, (0, max(0, len(some) - len(total))))
            total[: len(some)] += some
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    counted = documents.select(ids_col).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(counted["id"].to_pylist(), default=0) + 1, np.int64)
    counts[counted["id"].to_numpy()] = counted["n"].to_numpy()
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _make_room()
        part, before = TaskContext.get().partitionId(), 0
        for block, some in enumerate(some for batch in batches for some in _by_size(batch, BLOCK_TOKENS)):
            sizes, ids = _sizes(some.column(1)), _flat(some.column(1))
            payload, checkpoints = pack(ids, sizes, lengths, codes)
            row = [part, block, before, len(ids), some.column(0).to_pylist(), sizes.astype(np.int32), checkpoints, payload]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], [x.split()[0] for x in BLOCKS.split(", ")])
            before += len(ids)

    ids = F.col(ids_col)
    size = F.octet_length(ids) if isinstance(documents.schema[ids_col].dataType, BinaryType) else F.size(ids)
    keyed = documents.select(F.col(id_col).cast("long").alias("_id"), ids.alias("_ids"), size.alias("_n"), F.xxhash64(ids).alias("_hash"))
    order = ["_id", "_n", "_hash"]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("_id", "_ids")
    placed.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")
    documents.sparkSession.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/lengths")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids``) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers.
    """
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{path}/lengths").first()["lengths"]), np.uint8).astype(np.int64)
    codes, used, bits = canonical_codes(lengths), np.flatnonzero(lengths), int(lengths.max(initial=0))
    by_code = np.zeros(1 << bits, np.int32)
    ordered = used[np.argsort(codes[used] << (bits - lengths[used]))]
    filled = np.repeat(ordered, 1 << (bits - lengths[ordered]))
    by_code[: len(filled)] = filled

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ahead, doc_ids, sizes, checkpoints, payload in zip(*batch.columns, strict=True):
                sizes = sizes.values.to_numpy().astype(np.int64)
                ids = unpack(payload.as_py(), checkpoints.values.to_numpy(), sizes, by_code, lengths).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                texts = pa.array([ids[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(ahead.as_py() + ends - sizes), pa.array(sizes), texts], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))  # a row per range of ids
    ahead = F.sum("_n").over(Window.orderBy("part")) - F.col("_n")
    placed = blocks.join(F.broadcast(parts.select("part", ahead.alias("_ahead"))), "part")  # as many rows as files
    return placed.select((F.col("_ahead") + F.col("before")).alias("ahead"), "doc_ids", "lengths", "checkpoints", "payload").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
