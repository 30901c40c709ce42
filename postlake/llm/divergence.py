"""How much the sources of each language differ in their words, in exact arithmetic.

Every language gets a vocabulary of the terms in at least ``min_docs`` of its documents, as a count
vectoriser of unlimited vocabulary size would keep them. A corpus has too many terms for one machine,
so the vocabulary stays a distributed table: a row per term with a sparse vector of its counts by
source, summed from the documents' own sparse vectors. Sources are compared on those vectors. Terms
that a source lacks all have the same share there, so only the counts that aren't zero are visited.

A share is ``p = 1 + floor(10^9 (count + 1) / (N + V))``, with ``N`` counts and ``V`` terms in the
vocabulary; the distance of ``p`` from ``q`` is ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.words import array_slices
from postlake.sources.lake import new_work_dir

# ASCII other than letters separates terms, A-Z become small letters, and all other bytes stay.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
SCALE_STEPS, STEP = 3, 1000  # a share counts billionths, found three digits at a time to stay within 64 bits

TERMS = "lang int, term string, docs long, sources array<int>, counts array<long>"


def shares(counts: np.ndarray, total: np.ndarray | int, terms: np.ndarray | int) -> np.ndarray:
    """Each count's share among ``total`` counts of ``terms`` terms, in billionths and one more."""
    rest, share = counts + 1, np.zeros(np.broadcast(counts, total).shape, np.int64)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * STEP, total + terms)
        share = share * STEP + digits
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _lists(owner: np.ndarray, owners: int, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(owners + 1)).astype(np.int32), values)


def _term_rows(lang: np.ndarray, terms: pa.Array, docs: np.ndarray, owner: np.ndarray, sources: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(lang.astype(np.int32)), terms, pa.array(docs), _lists(owner, len(lang), sources.astype(np.int32)), _lists(owner, len(lang), counts)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs", "sources", "counts"])


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def _count_terms(texts: pa.Array, langs: np.ndarray, sources: np.ndarray, n_sources: int) -> pa.RecordBatch:
    """The terms of some documents: in how many of them each is, and its count by source."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = _TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer((offsets - offsets[0]).astype(np.int32)), pa.py_buffer(data)])
    split = pc.ascii_split_whitespace(plain)
    document = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    words = split.flatten().dictionary_encode()
    number = words.indices.to_numpy().astype(np.int64)
    if len(words.dictionary) and (blank := pc.index(words.dictionary, "").as_py()) >= 0:  # before or after a document's terms
        document, number = document[number != blank], number[number != blank]
    n = len(words.dictionary)
    in_document, count = _sums(document * n + number, np.ones(len(number), np.int64))
    document, number = in_document // max(n, 1), in_document % max(n, 1)
    by_source, counts = _sums((langs[document] * n + number) * n_sources + sources[document], count)
    by_term, docs = _sums(langs[document] * n + number, np.ones(len(number), np.int64))
    owner = np.searchsorted(by_term, by_source // n_sources)
    return _term_rows(by_term // max(n, 1), words.dictionary.take(pa.array(by_term % max(n, 1))), docs, owner, by_source % n_sources, counts)


def _merge_terms(rows: pa.RecordBatch, n_sources: int) -> pa.RecordBatch:
    """One row for each run of equal (lang, term)."""
    lang, term = rows.column(0).to_numpy(), rows.column(1)
    same = (np.diff(lang) == 0) & pc.equal(term.slice(1), term.slice(0, len(term) - 1)).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, ~same))
    run = np.cumsum(np.append(True, ~same)) - 1
    owner = np.repeat(run, pc.list_value_length(rows.column(3)).to_numpy())
    keys, counts = _sums(owner * n_sources + rows.column(3).flatten().to_numpy(), rows.column(4).flatten().to_numpy())
    return _term_rows(lang[first], term.take(pa.array(first)), np.add.reduceat(rows.column(2).to_numpy(), first), keys // n_sources, keys % n_sources, counts)


class Comparison:
    """Distances between all sources of a language, summed over the terms that are added to it."""

    def __init__(self, totals: np.ndarray, terms: int) -> None:
        self.totals, self.terms, n = totals, terms, len(totals)
        self.absent = shares(np.zeros(n, np.int64), totals, terms)
        self.both_absent = distance(self.absent[:, None], self.absent[None, :])
        self.sums = np.zeros((n, n), np.int64)

    def add(self, counts: np.ndarray) -> None:
        """Add terms, given as rows of their counts by source."""
        share, held = shares(counts, self.totals, self.terms), counts > 0
        self.sums += self.both_absent * len(counts)
        for source in range(len(self.totals)):
            rows = held[:, source]
            own, others = share[rows, source][:, None], share[rows]
            self.sums[source] += (distance(own, others) - self.both_absent[source]).sum(axis=0)
            only_here = ~held[rows]
            self.sums[:, source] += ((distance(self.absent[None, :], own) - self.both_absent[:, source]) * only_here).sum(axis=0)


def source_divergence(documents: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language, and list the terms that mark each of them.

    Takes ``text``, ``lang`` and ``source``; NULL counts as ''. Returns (``lang``, ``source``,
    ``part``, ``item``, ``value``, ``rank``): part ``pair`` has a row for each other source of the
    language with its distance over the whole vocabulary, part ``term`` the ``top_terms`` terms that
    are most above their share in the language. Equal values rank by item, in the order of its bytes.
    A source without terms takes part in the pairs. An empty table gives no rows.

    The names of languages and sources go to the driver; the result has their square in rows.
    """
    spark = documents.sparkSession
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    groups = sorted((r["lang"], r["source"]) for r in texts.select("lang", "source").distinct().collect())
    langs = sorted({lang for lang, _ in groups})
    names = [[source for lang, source in groups if lang == each] for each in langs]
    lang_of = {lang: i for i, lang in enumerate(langs)}
    place = {(lang, source): i for lang, held in zip(langs, names, strict=True) for i, source in enumerate(held)}
    width = max(map(len, names), default=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            group = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True))
            lang, source = np.array([lang_of[x] for x, _ in group]), np.array([place[x] for x in group])
            for part in array_slices(batch.column(0), 1 << 24):
                stop = row + len(part)
                yield _count_terms(part, lang[row:stop], source[row:stop], width)
                row = stop

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last term may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            batch = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)
            merged = _merge_terms(batch if held is None else pa.concat_batches([held, batch.cast(held.schema)]), width)
            held = merged.slice(len(merged) - 1)
            yield merged.slice(0, len(merged) - 1).filter(pc.field("docs") >= min_docs)
        if held is not None:
            yield held.filter(pc.field("docs") >= min_docs)

    path = f"{new_work_dir(spark, 'divergence')}/vocabulary"
    counted = texts.mapInArrow(count, TERMS).repartition("lang", "term").sortWithinPartitions("lang", "term")
    counted.mapInArrow(merge, TERMS).write.parquet(path)
    vocabulary = spark.read.parquet(path)

    terms, totals = np.zeros(len(langs), np.int64), [np.zeros(len(held), np.int64) for held in names]
    for r in vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect():
        terms[r["lang"]] = r["n"]
    by_source = vocabulary.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("at")).groupBy("lang", "at.sources")
    for r in by_source.agg(F.sum("at.counts").alias("n")).collect():
        totals[r["lang"]][r["sources"]] = r["n"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparisons = {}
        kinds = ["lang", "source", "other", "term", "value"]
        for batch in batches:
            for lang in np.unique(batch.column(0).to_numpy()).tolist():
                rows = batch.filter(pc.equal(batch.column(0), lang))
                here = comparisons.setdefault(lang, Comparison(totals[lang], int(terms[lang])))
                step = max(1, (1 << 20) // len(totals[lang]))
                for some in (rows.slice(start, step) for start in range(0, len(rows), step)):
                    owner = np.repeat(np.arange(len(some)), pc.list_value_length(some.column(3)).to_numpy())
                    source, held = some.column(3).flatten().to_numpy(), some.column(4).flatten().to_numpy()
                    counts = np.zeros((len(some), len(totals[lang])), np.int64)
                    counts[owner, source] = held
                    here.add(counts)
                    p = shares(held, totals[lang][source], here.terms)
                    q = shares(counts.sum(axis=1), int(totals[lang].sum()), here.terms)[owner]
                    above = np.flatnonzero(p > q)
                    n, found = len(above), some.column(1).take(pa.array(owner[above]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, lang, np.int32)), pa.array(source[above].astype(np.int32)), pa.nulls(n, pa.int32()), found, pa.array(distance(p, q)[above])], kinds
                    )
        for lang, here in comparisons.items():
            source, other = np.divmod(np.arange(here.sums.size), len(here.totals))
            columns = [np.full(len(source), lang), source, other]
            yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in columns), pa.nulls(len(source), pa.string()), pa.array(here.sums.reshape(-1))], kinds)

    compared = vocabulary.mapInArrow(compare, "lang int, source int, other int, term string, value long")
    number = spark.createDataFrame([(lang_of[lang], place[lang, source], lang, source) for lang, source in groups], "l int, s int, lang string, source string")
    named = number.select(F.col("l").alias("_lang"), F.col("s").alias("_other"), F.col("source").alias("item"))
    nothing = number.join(named, F.col("l") == F.col("_lang")).select(F.col("l").alias("lang"), F.col("s").alias("source"), F.col("_other").alias("other"), F.lit(0).cast("long").alias("value"))
    pairs = compared.where(F.col("other").isNotNull()).select("lang", "source", "other", "value").unionByName(nothing).where("source <> other")
    pairs = pairs.groupBy("lang", "source", "other").agg(F.sum("value").alias("value")).join(named, (F.col("lang") == F.col("_lang")) & (F.col("other") == F.col("_other")))

    def ranked(rows: DataFrame, part: str, item: Column) -> DataFrame:
        rows = rows.select(F.col("lang").alias("l"), F.col("source").alias("s"), F.lit(part).alias("part"), item.alias("item"), "value")
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("l", "s").orderBy(F.col("value").desc(), "item")))

    marks = ranked(compared.where(F.col("other").isNull()), "term", F.col("term")).where(F.col("rank") <= top_terms)
    found = ranked(pairs, "pair", F.col("item")).unionByName(marks)
    return found.join(number, ["l", "s"]).select("lang", "source", "part", "item", "value", "rank")
