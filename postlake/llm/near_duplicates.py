"""Near-duplicate texts by SimHash fingerprints, matched through Golay codewords.

Fingerprint. The XXH64 of every word shingle votes on each of 64 bits. Similar texts share most
shingles, so their fingerprints differ in few bits.

Finding all pairs within 4 bits without comparing all. The fingerprint is cut into three segments,
each a word of the binary Golay code's space (23 bits, any word within 3 bits of one codeword). A
segment is described by the indices of the codewords within 4 bits: one, or six if the nearest is 3
away. Two segments at most 2 bits apart always share such an index, as every word between them has
a codeword within 3 bits. When 4 differing bits fall on three segments, two segments differ in at
most 1 bit each, or one agrees in full and another differs in 2. So two kinds of keys find every pair:

* the indices of two segments together. Here each segment keeps its nearest codeword and of the
  others only those with a smaller index, which still share one index when 1 bit differs;
* one whole segment together with all indices of the next.

Fingerprints that share a key meet in one bucket, where every pair's distance is checked. A bucket
reports a spanning forest of its links, not the pairs, so its output never exceeds its input, and a
bucket above ``BLOCK`` fingerprints is dealt out as pairs of blocks. Links join into groups by
iterated joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import slices, word_pieces
from postlake.operators.graph import connected_components

SEED = 42
BLOCK = 8192
MOST_BITS = 4

_GENERATOR = 0b110001110101  # of the cyclic (23, 12) Golay code
_STARTS, _WIDTHS = (0, 22, 43), (22, 21, 21)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator; 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def _error_table() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: up to six error patterns of at most 4 bits, the lightest first, and how many."""
    bits = 1 << np.arange(23)
    patterns = [np.zeros(1, np.int64)]
    for _ in range(4):
        low = np.array([p & -p if p else 1 << 23 for p in patterns[-1]])
        patterns.append((patterns[-1][:, None] | bits)[bits < low[:, None]])
    table, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight, some in enumerate(patterns):
        for pattern, rest in zip(some.tolist(), _remainder(some).tolist(), strict=True):
            if weight < 4 or table[rest, 0].bit_count() == 3:
                table[rest, count[rest]] = pattern
                count[rest] += 1
    return table, count


def codeword_indices(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 23-bit word: the indices of the codewords within 4 bits, nearest first, and which of the six count."""
    rest = _remainder(segments)
    table, count = _ERRORS
    return (segments[:, None] ^ table[rest]) >> 11, np.arange(6) < count[rest][:, None]


_ERRORS = _error_table()


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, position of the fingerprint) such that any two fingerprints within 4 bits share a key."""
    parts = [((fingerprints >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in zip(_STARTS, _WIDTHS, strict=True)]
    coded = [codeword_indices(p) for p in parts]
    fewer = [(index, real & (np.arange(6) == 0) | real & (index < index[:, :1])) for index, real in coded]
    keys, owners = [], []
    for kind in range(3):
        after = (kind + 1) % 3
        (one, one_real), (two, two_real) = fewer[kind], fewer[after]
        pairs = (one[:, :, None] << 12 | two[:, None, :]) | kind << 60
        real = one_real[:, :, None] & two_real[:, None, :]
        keys.append(pairs[real])
        owners.append(np.nonzero(real)[0])
        index, real = coded[after]
        keys.append(((parts[kind][:, None] << 12 | index) | (kind + 3) << 60)[real])
        owners.append(np.nonzero(real)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _fingerprint(text: bytes | None, shingle: int) -> int:
    votes, n, before = np.zeros(64, np.int64), 0, []
    for words in word_pieces(text):
        words = before + words
        if len(words) >= shingle:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate([[0], ends[:-shingle]]).tolist()
            digest = xxhash.xxh64_intdigest
            hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=True)], "<u8")
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            n += len(hashes)
        before = words[-(shingle - 1) :] if shingle > 1 else []
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(before), SEED) if before else 0
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """The 64-bit fingerprint of a text as a signed long.

    Repeated shingles vote repeatedly. A text of fewer words than ``shingle`` is one shingle; one
    without words, or NULL, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [_fingerprint(text, shingle) for part in slices(column) for text in part]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _forest(one: np.ndarray, two: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``most_bits`` between two blocks (or inside one), thinned to a spanning forest."""
    same = one is two
    nodes = np.unique(np.concatenate([one, two]))
    parent = list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    left, right = [], []
    step = max(1, (1 << 22) // max(1, len(two)))
    for at in range(0, len(one), step):
        near = np.bitwise_count(one[at : at + step, None] ^ two[None, :]) <= most_bits
        i, j = np.nonzero(near)
        i = i + at
        if same:
            i, j = i[i < j], j[i < j]
        for a, b in zip(np.searchsorted(nodes, one[i]).tolist(), np.searchsorted(nodes, two[j]).tolist(), strict=True):
            if (x := root(a)) != (y := root(b)):
                parent[x] = y
                left.append(a)
                right.append(b)
    return nodes[left], nodes[right]


def _bucket_links(most_bits: int):
    """Rows of (key, fingerprint), sorted by key, to links (0, a, b); members of large buckets to (1, key, fingerprint)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(large: int, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(a), large, np.int32)), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["large", "a", "b"])

        keys, prints, going = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        none = pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["key", "fp"])
        for batch in chain(batches, [None]):
            batch_keys = (batch or none).column(0).to_numpy()
            keys = np.concatenate([keys, batch_keys])
            prints = np.concatenate([prints, (batch or none).column(1).to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            if keys[0] == going:  # the rest of a large bucket
                n = int(np.searchsorted(keys, going, "right"))
                yield out(1, keys[:n], prints[:n])
                keys, prints = keys[n:], prints[n:]
                if not len(keys):
                    continue
            starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            whole = len(starts) - 1 if batch is None else len(starts) - 2  # the last bucket may go on
            sizes = np.diff(starts)
            a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            twos = starts[:-1][:whole][sizes[:whole] == 2]
            near = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= most_bits]
            a.append(prints[near])
            b.append(prints[near + 1])
            for i in np.flatnonzero(sizes[:whole] > 2):
                members = prints[starts[i] : starts[i + 1]]
                if len(members) > BLOCK:
                    yield out(1, np.full(len(members), keys[starts[i]]), members)
                else:
                    x, y = _forest(members, members, most_bits)
                    a.append(x)
                    b.append(y)
            yield out(0, np.concatenate(a), np.concatenate(b))
            keys, prints = keys[starts[whole] :], prints[starts[whole] :]
            if len(keys) > BLOCK:
                going = int(keys[0])
                yield out(1, keys, prints)
                keys, prints = keys[:0], prints[:0]

    return links


def fingerprint_links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect distinct fingerprints (column ``fp``) within ``most_bits``, 4 at most.

    Two fingerprints are connected by the links exactly if a chain of near pairs connects them.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for at in range(0, len(prints), 10_000):
                key, owner = bucket_keys(prints[at : at + 10_000].view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[at + owner])], ["key", "fp"])

    def blocks(pair: pa.Table) -> pa.Table:
        prints, block = pair["fp"].to_numpy().view(np.uint64), pair["block"].to_numpy()
        one, two = (np.unique(prints[block == x]) for x in (block.min(), block.max()))
        a, b = _forest(one, one if block.min() == block.max() else two, most_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    found = (
        fingerprints.select("fp")
        .mapInArrow(keys, "key long, fp long")
        .repartition("key")
        .sortWithinPartitions("key", "fp")
        .mapInArrow(_bucket_links(most_bits), "large int, a long, b long")
        .checkpoint()
    )
    members = found.where("large = 1").select(F.col("a").alias("key"), F.col("b").alias("fp"))
    counts = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("fp"), F.col("n").cast("long")).cast("int")
    dealt = members.join(counts, "key").select("key", "fp", "n", block.alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other")
    large = (
        dealt.select("key", "fp", "block", other)
        .select("key", "fp", "block", F.least("block", "other").alias("_low"), F.greatest("block", "other").alias("_high"))
        .groupBy("key", "_low", "_high")
        .applyInArrow(blocks, "a long, b long")
    )
    return found.where("large = 0").select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(large.toDF("src", "dst")).distinct()


def _look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join with a table of one row per key, without gathering the rows of a frequent key in one task.

    Keys of more than a thousandth of the rows are sent to every task; there are fewer than 1,000.
    """
    often = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows.count() / 1000).select(key).checkpoint()
    known = F.broadcast(table.join(F.broadcast(often), key, "left_semi"))
    return rows.join(known, key).unionByName(rows.join(F.broadcast(often), key, "left_anti").join(table, key))


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id among the texts that a chain of near-duplicates reaches.
    Repeated rows stay repeated; a row without an id belongs to its text's group, whose id is NULL
    only if no member has one.
    """
    prints = docs.select(F.col(id_col), simhash(text_col, shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("_first")).checkpoint()
    links = fingerprint_links(distinct, most_bits).checkpoint()
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    labels = connected_components(linked, links).checkpoint()
    smallest = labels.join(distinct, labels["node"] == distinct["fp"]).groupBy("component").agg(F.min("_first").alias("component_id"))
    first = _look_up(labels, smallest, "component").select(F.col("node").alias("fp"), "component_id")
    groups = distinct.join(first, "fp", "left").select(F.col("fp").alias("fingerprint"), F.coalesce("component_id", "_first").alias("component_id")).checkpoint()
    return _look_up(prints, groups, "fingerprint").select(id_col, "fingerprint", "component_id")
