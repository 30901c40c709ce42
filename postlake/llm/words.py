"""Words of raw text, and per-word values that are computed once and looked up after that.

A word is a run of bytes other than white space (space and bytes 9 to 13), with A-Z lower-cased.
Columns reach Python as bytes, so nothing is decoded only to be split.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = re.compile(rb"[ \t-\r]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_pieces(text: bytes | None, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a whole text, in lists that each cover about ``size`` bytes."""
    text, start = text or b"", 0
    while len(text) - start > size and (gap := _SPACE.search(text, start + size)):
        yield text[start : gap.start()].lower().split()
        start = gap.end()
    yield text[start:].lower().split()


def slices(column: pa.Array, size: int = 1 << 22) -> Iterator[list]:
    """The values of a binary or text column in order, in lists of about ``size`` bytes."""
    held, total = [], 0
    for value in column:
        held.append(value.as_py())
        total += len(held[-1] or "")
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def array_slices(column: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """A text or binary column in order, in slices of about ``size`` bytes and one value at least."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield column.slice(start, stop - start)
        start = stop


class WordNumbers(dict):
    """Numbers words from 0 in the order in which they first appear; ``new`` lists the unseen ones.

    Only the first ``most`` are kept, and as frequent words come early they cover most of a text.
    Later ones get the numbers from ``most`` on, which are given out anew after ``settle``.
    """

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most, self.next = most, 0
        self.new: list = []

    def __missing__(self, word: bytes | str) -> int:
        number = self.next
        self.next += 1
        if number < self.most:
            self[word] = number
        self.new.append(word)
        return number

    def settle(self) -> None:
        self.next = min(self.next, self.most)


class WordValues:
    """A row of values for each word, made by ``make`` when the word first appears.

    Natural text repeats its words, so most look-ups cost one dictionary access. The ``most`` words
    that a worker remembers bound its memory and change no result.
    """

    def __init__(self, make: Callable[[list[bytes]], np.ndarray], most: int = 250_000) -> None:
        self.make, self.numbers, self.values, self.filled = make, WordNumbers(most), None, 0

    def _fill(self) -> None:
        new = self.numbers.new
        if not new:
            return
        rows = self.make(new)
        end = self.filled + len(new)
        if self.values is None:
            self.values = np.zeros((max(1024, 2 * end), rows.shape[1]), rows.dtype)
        elif end > len(self.values):
            grown = np.zeros((end + end // 2, rows.shape[1]), rows.dtype)
            grown[: self.filled] = self.values[: self.filled]
            self.values = grown
        self.values[self.filled : end] = rows
        self.numbers.new = []
        self.numbers.settle()
        self.filled = self.numbers.next

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The rows of ``words``, in order."""
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self._fill()
        if self.values is None:
            return self.make([])
        return self.values[numbers]


def subword_buckets(words: list[bytes], sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets (below ``2 ** bits``) of the words' byte n-grams, and the word each belongs to.

    Words are marked with ``<`` and ``>`` first, so an n-gram at an edge differs from one inside.
    """
    buckets, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if not words:
        return buckets[0], owners[0]
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
    rolling = np.zeros(len(data), np.uint64)
    for n in range(1, max(sizes) + 1):
        rolling = rolling[: len(data) - n + 1] * np.uint64(1_000_003) + data[n - 1 :]
        if not len(rolling):
            break
        if n in sizes:
            whole = left[: len(rolling)] >= n
            mixed = (rolling[whole] ^ (rolling[whole] >> np.uint64(29)) ^ np.uint64(n)) * _MULTIPLIER
            buckets.append((mixed >> np.uint64(64 - bits)).astype(np.int64))
            owners.append(owner[: len(rolling)][whole])
    return np.concatenate(buckets), np.concatenate(owners)
