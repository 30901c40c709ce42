"""Packing documents into training sequences of a fixed number of tokens, as few as possible.

Only documents longer than a sequence are cut. What remains is bin packing, and its size doesn't
depend on the corpus: Spark counts the pieces of each length, and there are no more lengths than a
sequence has tokens. Bin completion then plans how many sequences take which lengths:

* the longest piece left opens a sequence, and the rest of it is filled in every way worth trying:
  fillings to which another piece could be added, or in which one piece could take the place of
  several or of a shorter one, are dominated and left out;
* a filling is repeated as often as the pieces allow, and branches stop once the unused tokens so
  far exceed what the best plan so far leaves unused;
* the first plan is best-fit decreasing, which is often optimal at once.

Pieces of one length are alike, so each takes the place of its number among them. Those numbers come
from counts per task, without sorting or collecting the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.byte_bpe import token_arrays
from postlake.llm.token_files import token_memory
from postlake.sources.lake import new_work_dir

Plan = list[tuple[tuple[int, ...], int]]  # the lengths in a sequence, and the number of such sequences


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over counted lengths: each piece goes where it leaves the least room."""
    free: dict[int, dict[tuple[int, ...], int]] = {}  # room left -> what is in such sequences -> their number
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in free if r >= length), default=capacity)
            some = free.get(room) or {(): left}
            held, number = some.popitem()
            if not some:
                free.pop(room, None)
            each = min(room // length, left)  # it stays the best fit until it is full
            used = min(number, left // each)
            for n, inside in ((used, held + (length,) * each), (number - used, held)):
                if n and inside:
                    group = free.setdefault(capacity - sum(inside), {})
                    group[inside] = group.get(inside, 0) + n
            left -= used * each
    return [(held, number) for some in free.values() for held, number in some.items()]


def undominated_fillings(counts: dict[int, int], room: int, most_unused: int, most_tries: int) -> Iterator[tuple[int, ...]]:
    """The ways to fill ``room`` with counted lengths that may be part of the best plan, longest pieces first.

    They leave at most ``most_unused`` tokens. At most ``most_tries`` sets of lengths are looked at.
    """
    lengths = sorted((length for length in counts if length <= room), reverse=True)
    present = sum(1 << length for length in lengths)  # a set of lengths is a number with a bit for each
    tries = 0

    def dominated(chosen: tuple[int, ...], left: int) -> bool:
        spare = present & ~sum(1 << length for length in set(chosen) if counts[length] == chosen.count(length))
        sums, several = 1, 0  # what some of the chosen add up to, and what two or more of them do
        for length in chosen:
            several |= (several | sums & ~1) << length
            sums |= sums << length
        return bool(several & spare) or any((sums << more) & spare for more in range(1, left + 1))

    def fill(chosen: tuple[int, ...], left: int, at: int) -> Iterator[tuple[int, ...]]:
        nonlocal tries
        for i in range(at, len(lengths)):
            length = lengths[i]
            if length <= left and counts[length] > chosen.count(length):
                yield from fill((*chosen, length), left - length, i)
                if tries >= most_tries:
                    return
        tries += 1
        if left <= most_unused and not dominated(chosen, left):
            yield chosen

    yield from fill((), room, 0)


def plan_sequences(counts: dict[int, int], capacity: int, most_steps: int = 5_000, most_tries: int = 200) -> Plan:
    """Bin completion over counted lengths of at most ``capacity``.

    The search ends with the optimum, or with the best plan found by the time that ``most_steps``
    sequences were opened, with ``most_tries`` fillings looked at for each.
    """
    counts = {length: n for length, n in counts.items() if n}
    best, total = best_fit(counts, capacity), sum(length * n for length, n in counts.items())
    fewest, least = sum(n for _, n in best), -(-total // capacity)

    def open_sequence(left: dict[int, int], used: int) -> tuple[dict[int, int], int, Iterator[tuple[int, ...]]]:
        longest, rest = max(left), sum(length * n for length, n in left.items())
        unused = (fewest - 1 - used) * capacity - rest  # a better plan has one sequence fewer for all pieces
        others = {length: n - (length == longest) for length, n in left.items() if n > (length == longest)}
        fillings = undominated_fillings(others, capacity - longest, unused, most_tries) if unused >= 0 else iter(())
        return left, used, ((longest, *filling) for filling in fillings)

    opened, plan = [open_sequence(counts, 0)] if fewest > least else [], []
    for _ in range(most_steps):
        while opened and (inside := next(opened[-1][2], None)) is None:
            opened.pop()
            plan = plan[: len(opened) - 1]
        if not opened or fewest == least:
            break
        left, used, _ = opened[-1]
        times = min(left[length] // inside.count(length) for length in set(inside))
        if wasted := capacity - sum(inside):
            unused = (fewest - 1 - used) * capacity - sum(length * n for length, n in left.items())
            times = max(1, min(times, unused // wasted))
        plan = [*plan[: len(opened) - 1], (inside, times)]
        after = {length: n - times * inside.count(length) for length, n in left.items()}
        after = {length: n for length, n in after.items() if n}
        if after:
            opened.append(open_sequence(after, used + times))
        elif used + times < fewest:
            best, fewest = plan, used + times
    return best


def _places(plan: Plan, capacity: int) -> tuple[np.ndarray, ...]:
    """Which numbers of a length go into which sequences, sorted by length and number.

    An entry tells the key ``length << 48 | first number``, the first of its sequences, how many
    pieces of the length each holds, and the offset of the first of these.
    """
    taken, entries, sequence = dict.fromkeys(range(capacity + 1), 0), [], 0
    for inside, times in plan:
        offset = 0
        for length in sorted(set(inside), reverse=True):
            each = inside.count(length)
            entries.append((length << 48 | taken[length], sequence, each, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    return tuple(np.array(sorted(entries), np.int64).reshape(-1, 4).T)


def cut_documents(documents: DataFrame, definition: str, capacity: int, end: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document, followed by ``end``, in pieces of at most ``capacity``.

    ``definition`` is the JSON text of a byte-level tokenizer. All pieces of a document but the first
    are full. Rows are (``id_col``, ``piece``, ``start``, ``length``, ``ids``); ``ids`` are little-endian
    32-bit integers. A NULL text counts as empty, and every row counts, repeated ones too.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, offsets in token_arrays(token_memory(definition), iter([batch.column(1)]), end):
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[owner] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[owner], capacity)
                edges = np.append(offsets[:-1][owner] + start, offsets[-1]) * 4
                held = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                columns = [batch.column(0).take(pa.array(owner + row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), held]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "ids"])
                row += len(sizes)

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int, length: Column | str = "length") -> DataFrame:
    """Place pieces of ``length`` 1 to ``capacity`` into as few sequences as bin completion finds.

    Returns the rows of ``pieces`` with ``sequence_id`` and ``offset``, which replace columns of that
    name. The places in a sequence follow one another without gaps. The pieces are written to the
    session's shared folder first, as numbers given in one run must not change in the next.
    """
    spark = pieces.sparkSession

    @F.arrow_udf("task int, number long")
    def numbered(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for column in lengths:
            values = column.to_numpy()
            order = np.argsort(values, kind="stable")
            ordered, number = values[order], np.empty(len(values), np.int64)
            number[order] = seen[ordered] + np.arange(len(values)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(values, minlength=capacity + 1)
            yield pa.StructArray.from_arrays([pa.array(np.full(len(values), task, np.int32)), pa.array(number)], ["task", "number"])

    size = (F.col(length) if isinstance(length, str) else length).cast("long")
    path = f"{new_work_dir(spark, 'packing')}/pieces"
    pieces.select(F.struct(*[pieces[c] for c in pieces.columns]).alias("row"), size.alias("size"), numbered(size).alias("at")).select(
        "row", "size", "at.task", "at.number"
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    by_task = stored.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["size"]: r["n"] for r in by_task.groupBy("size").agg(F.sum("n").alias("n")).collect()}  # a row for each length
    keys, sequences, each, offsets = _places(plan_sequences(counts, capacity), capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def place(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        sizes, numbers = sizes.to_numpy(), numbers.to_numpy()
        at = np.searchsorted(keys, sizes << 48 | numbers, "right") - 1
        among = numbers - (keys[at] & (1 << 48) - 1)
        return pa.StructArray.from_arrays([pa.array(sequences[at] + among // each[at]), pa.array(offsets[at] + among % each[at] * sizes)], ["sequence_id", "offset"])

    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_task.select("size", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    placed = stored.join(ahead, ["size", "task"]).select("row", place("size", F.col("ahead") + F.col("number")).alias("place"))
    return placed.select(*[F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")], "place.*")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: one row per ``sequence_id`` with the ``ids`` of its pieces end to end."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # a sequence's worth of tokens at most
    joined = F.aggregate(pieces, F.lit(b"").cast("binary"), lambda ids, piece: F.concat(ids, piece["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
