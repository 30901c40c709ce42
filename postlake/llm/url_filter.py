"""Allow and block rules for URLs, kept in a sorted array of digests.

A rule names a host and the start of a path; it holds for the host, its subdomains and every path
that starts so. The rules' 64-bit xxHash digests are stored in ascending order beside the rules
themselves. Spark hands the file to every executor, whose workers map it into memory and share it.
A URL's possible rules, one for each parent domain and each length that a rule's path has, are
looked up together by binary search, and a digest counts only if the stored rule is the same text.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def write_rules(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write (verdict, rule) pairs, a rule being ``host/path-start``, as a digest array.

    The file holds the number of rules and of path lengths, the sorted digests, where each entry
    ends, the lengths, and the entries: ``a`` or ``b`` for allow or block, then the rule. Of two
    rules with the same text, a block wins.
    """
    verdicts = {}
    for verdict, rule in rules:
        if verdict not in ("allow", "block") or "/" not in rule:
            raise ValueError(f"not a rule: {verdict} {rule}")
        host, slash, rest = rule.partition("/")
        key = (host.translate(str.maketrans(_UPPER, _LOWER)) + slash + rest).encode()
        verdicts[key] = b"b" if verdict == "block" or verdicts.get(key) == b"b" else b"a"
    ordered = sorted(verdicts, key=lambda rule: (xxhash.xxh64_intdigest(rule), rule))
    lengths = sorted({len(rule) - rule.index(b"/") for rule in ordered})
    entries = [verdicts[rule] + rule for rule in ordered]
    with open(path, "wb") as out:
        out.write(np.array([len(ordered), len(lengths)], np.uint64).tobytes())
        out.write(np.array([xxhash.xxh64_intdigest(rule) for rule in ordered], np.uint64).tobytes())
        out.write(np.cumsum([0, *map(len, entries)]).astype(np.uint64).tobytes())
        out.write(np.array(lengths, np.uint64).tobytes())
        out.write(b"".join(entries))


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n, n_lengths = data[:16].view(np.uint64).tolist()
        ends = np.cumsum([16, 8 * n, 8 * (n + 1), 8 * n_lengths]).tolist()
        self.digests, self.ends, lengths = (data[a:b].view(np.uint64) for a, b in zip(ends, ends[1:], strict=False))
        self.lengths, self.entries = lengths.tolist(), data[ends[-1] :]

    def _entry(self, at: int) -> bytes:
        return self.entries[int(self.ends[at]) : int(self.ends[at + 1])].tobytes()

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """The longest rule that fits each URL, with its verdict."""
        keys, owners = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            start, tail = host.encode(), path.encode()
            while start:
                for length in self.lengths:
                    if length <= len(tail):
                        keys.append(start + tail[:length])
                        owners.append(i)
                start = start.partition(b".")[2]
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        found: list[tuple[str, str] | None] = [None] * len(hosts)
        at = np.searchsorted(self.digests, digests)
        inside = np.flatnonzero(at < len(self.digests))
        for i in inside[self.digests[at[inside]] == digests[inside]].tolist():
            position = int(at[i])
            while position < len(self.digests) and self.digests[position] == digests[i]:
                entry = self._entry(position)
                if entry[1:] == keys[i]:
                    best = found[owners[i]]
                    if best is None or len(keys[i]) > len(best[0].encode()):
                        found[owners[i]] = keys[i].decode(), "block" if entry[:1] == b"b" else "allow"
                    break
                position += 1
        return found


def judge_urls(spark: SparkSession, rules: Iterable[tuple[str, str]], url: Column | str, otherwise: str = "allow") -> Column:
    """Struct of ``rule`` and ``verdict`` for a URL: the longest rule that fits, else NULL and ``otherwise``.

    ``rules`` are (``allow`` or ``block``, ``host/path-start``) pairs. A NULL URL, or one without
    ``://``, fits no rule.
    """
    folder = tempfile.mkdtemp(prefix="url-rules-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"{uuid.uuid4().hex}.rules"
    write_rules(rules, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))

    @F.arrow_udf("rule string, verdict string")
    def judge(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        file = RuleFile(SparkFiles.get(name))
        for hosts, paths in columns:
            found = file.judge(hosts.to_pylist(), paths.to_pylist())
            rule = pa.array([f and f[0] for f in found], pa.string())
            yield pa.StructArray.from_arrays([rule, pa.array([f[1] if f else otherwise for f in found], pa.string())], ["rule", "verdict"])

    return judge(url_host(url), url_path(url))
