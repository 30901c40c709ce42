"""Approximate nearest neighbours by inner product, through cross-polytope hashing.

Vectors are hashed in bands, each of norms within a factor of two. A vector is scaled by its band's
largest norm and gets one more component that makes its length 1, so within a band the largest inner
product becomes the smallest angle. Each table rotates the vectors pseudo-randomly
(three rounds of random signs and a fast Hadamard transform) and files each under the axis, with its
sign, that it lies nearest to. A query looks into the buckets of its nearest few axes in every table and band.
What it meets there is ranked by the exact inner product of the original vectors. A query that meets
too few vectors is compared with all of them.

Equal vectors are searched once, keeping as many of their ids as a result can hold, so any number of
copies costs as much as one. A bucket of more than ``BUCKET_ROWS`` rows is dealt out in parts of about
that size, and its queries look into each. No query is sent to a bucket that holds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES, PROBES = 20, 8
BUCKET_ROWS = 20_000
BANDS = 64  # the last one holds all smaller norms


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs, then a Hadamard transform, for each row of ``signs``."""
    n, size = vectors.shape
    for flip in signs:
        vectors, half = vectors * flip, 1
        while half < size:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            half *= 2
    return vectors


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each row, the ``probes`` signed axes nearest to it after the table's rotation, nearest first."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size), np.float32)
    padded[:, : vectors.shape[1]] = vectors
    turned = _rotate(padded, np.random.default_rng(table).choice(np.array([-1, 1], np.float32), (3, size)))
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` nearest found for each row where ``is_query`` holds.

    Nearest first, ties to the smaller id; a row is no neighbour of its own id. A vector that is
    NULL or zero, holds a NULL or non-finite component, or is not of the most common length takes no
    part, nor does one without an id. Fewer than ``k`` are found only if there are no more.
    """
    finite = F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).alias("_v"), is_query.alias("_asks"))
    rows = rows.where(F.col("_id").isNotNull() & finite & F.exists("_v", lambda x: x != 0))
    squares = F.aggregate("_v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usual = rows.groupBy(F.size("_v").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(squares)).alias("norm")).orderBy(F.desc("n"), "size").first()
    size, norm = (usual["size"], usual["norm"]) if usual else (1, 1.0)
    rows = rows.where(F.size("_v") == size)

    order = Window.partitionBy("_v").orderBy("_id")
    first = rows.select("_v", "_id").distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    copies = first.groupBy("_v").agg(F.array_sort(F.collect_list("_id")).alias("_ids"))
    asked = rows.where("_asks").select(F.col("_v").alias("_q"), F.col("_id").alias("query_id")).distinct()
    asking = asked.select(F.col("_q").alias("_v")).distinct().withColumn("_asks", F.lit(True))
    width = 4 * (size + 1)  # more than there are signed axes

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds each vector's band and its bucket in every table."""
        for batch in batches:
            if not batch.num_rows:
                continue
            scaled = _matrix(batch.column(0)) / norm
            length = np.sqrt((scaled**2).sum(axis=1, keepdims=True))
            band = np.clip(np.floor(-np.log2(np.maximum(length, 1e-300))), 0, BANDS - 1)
            scaled *= 2**band
            last = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
            turned, band = np.concatenate([scaled, last], axis=1).astype(np.float32), band[:, 0].astype(np.int64)
            cells = np.stack([(table * BANDS + band) * width + nearest_axes(turned, table, 1)[:, 0] for table in range(tables)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(band), pa.array(list(cells), pa.list_(pa.int64()))], ["_v", "_ids", "_asks", "_band", "_cells"])

    vector = f"_v {dict(rows.dtypes)['_v']}, _ids array<long>"
    marked = copies.join(asking, "_v", "left").select("_v", "_ids", F.coalesce("_asks", F.lit(False)).alias("_asks"))
    distinct = marked.mapInArrow(file, f"{vector}, _asks boolean, _band long, _cells array<long>").checkpoint()
    bands = [row["_band"] for row in distinct.select("_band").distinct().collect()]
    sizes = distinct.select(F.explode("_cells").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    held = sizes.orderBy("cell").toArrow()  # at most one for each signed axis, band and table, whatever the number of rows
    held_cells, held_parts = held["cell"].to_numpy(), -(-held["n"].to_numpy() // BUCKET_ROWS)

    def parts_of(cells: np.ndarray) -> np.ndarray:
        """The number of parts of each bucket, 0 if it holds nothing."""
        at = np.minimum(np.searchsorted(held_cells, cells), len(held_cells) - 1)
        return np.where(held_cells[at] == cells, held_parts[at], 0)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _matrix(batch.column(2)).astype(np.int64) if batch.num_rows else np.zeros((0, tables), np.int64)
            keys = np.array([ids[0] for ids in batch.column(1).to_pylist()], np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            for cell in cells.T:
                part = keys.astype(np.int64) % parts_of(cell)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(part), batch.column(0), batch.column(1)], ["cell", "part", "_v", "_ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = _matrix(batch.column(0))
            turned /= np.abs(turned).max(axis=1, keepdims=True)
            turned = np.concatenate([turned, np.zeros((len(turned), 1))], axis=1).astype(np.float32)
            for table in range(tables):
                axes = nearest_axes(turned, table, probes)
                for cell in ((table * BANDS + band) * width + axis for band in bands for axis in axes.T):
                    parts = parts_of(cell)
                    for part in range(parts.max()):
                        some = pa.array(np.flatnonzero(parts > part))
                        columns = [pa.array(cell).take(some), pa.array(np.full(len(some), part)), batch.column(0).take(some), batch.column(1).take(some)]
                        yield pa.RecordBatch.from_arrays(columns, ["cell", "part", "_v", "_ids"])

    dealt = f"cell long, part long, {vector}"
    index = distinct.select("_v", "_ids", "_cells").mapInArrow(deal, dealt)
    queries = distinct.where("_asks").select("_v", "_ids").mapInArrow(ask, dealt)

    def closest(filed: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if filed.num_rows and asking.num_rows:
            there, here = _matrix(filed["_v"]), _matrix(asking["_v"])
            ids, keys = filed["_ids"].to_pylist(), np.array([x[0] for x in asking["_ids"].to_pylist()])
            smallest = np.array([x[0] for x in ids])
            for at in range(0, len(here), 256):
                scores = here[at : at + 256] @ there.T
                for key, row, one in zip(keys[at : at + 256], scores, here[at : at + 256], strict=True):
                    near = np.flatnonzero(row >= np.partition(row, -min(k + 1, len(row)))[-min(k + 1, len(row))] - 1e-9)
                    exact = (there[near] * one).sum(axis=1)
                    near, exact = (x[np.lexsort((smallest[near], -exact))[: k + 1]] for x in (near, exact))
                    members = [ids[i] for i in near]
                    found[0].append(np.full(sum(map(len, members)), key))
                    found[1].append(np.array([i for m in members for i in m], np.int64))
                    found[2].append(np.repeat(exact, list(map(len, members))))
        columns = [np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(found, (np.int64, np.int64, np.float64), strict=True)]
        return pa.table(dict(zip(("_key", "_id", "score"), columns, strict=True)))

    best = Window.partitionBy("_key").orderBy(F.desc("score"), "_id")

    def meet(filed: DataFrame, asking: DataFrame, *by: str) -> DataFrame:
        met = filed.groupBy(*by).cogroup(asking.groupBy(*by)).applyInArrow(closest, "_key long, _id long, score double")
        return met.groupBy("_key", "_id").agg(F.max("score").alias("score")).withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)

    met = meet(index, queries, "cell", "part").checkpoint()
    served = met.where(F.col("_n") == k + 1).select("_key")  # one of them may be the query itself
    short = distinct.where("_asks").select("_v", "_ids", F.col("_ids")[0].alias("_key")).join(served, "_key", "left_anti").select("_v", "_ids").checkpoint()
    if not short.isEmpty():
        blocks = -(-distinct.count() // BUCKET_ROWS)
        everything = distinct.select("_v", "_ids", F.pmod(F.xxhash64(F.col("_ids")[0]), F.lit(blocks)).alias("part"))
        exact = meet(everything, short.select("_v", "_ids", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("part")), "part")
        met = met.join(served, "_key", "left_semi").unionByName(exact)
    keyed = asked.join(distinct.select("_v", F.col("_ids")[0].alias("_key")), F.col("_q") == F.col("_v")).select("query_id", "_key")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "_id"))
    return (
        keyed.join(met, "_key")
        .where(F.col("_id") != F.col("query_id"))
        .select("query_id", rank.alias("rank"), F.col("_id").alias("vec_id"), "score")
        .where(F.col("rank") <= k)
    )
