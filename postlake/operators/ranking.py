"""Ranking within groups without sending a whole group to one task.

A plain ``row_number() OVER (PARTITION BY g ORDER BY o)`` shuffles every row
of a group to a single task. One hot group (a hashtag carrying a third of all
posts) then becomes one straggler task that sorts and buffers that third.
Both operators here keep the result exact while spreading every group over
many tasks:

* :func:`top_n_per_group` ranks inside salted sub-groups first and keeps
  only each sub-group's first ``n`` rows. The true top ``n`` of a group is
  contained in the union of its sub-groups' top ``n``, so a second, small
  window over the survivors gives the exact ranks.
* :func:`number_rows` numbers every row of every group. It range-partitions
  the rows on (group, order), stores that assignment once, numbers rows
  inside each (range, group) block and adds the number of the group's rows
  in earlier ranges. Blocks are at most one range partition in size, and the
  offset table has one row per (group, range) pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64
MOST_SUB_GROUPS = 1024


def _salt_buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return buckets
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(DEFAULT_SALT_BUCKETS, 2 * parts)


def prune_to_top_n(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int | Column | None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Drop rows that cannot be among the first ``n`` of their group; exact, no ranks.

    Rows are ranked inside salted sub-groups and only each sub-group's first
    ``n`` survive. Many sub-groups are followed by a second level of fewer, so
    at most ``MOST_SUB_GROUPS * n`` rows of a group are left, however many
    shuffle partitions there are. A NULL limit keeps every row of the group.
    """
    if n is None:
        return df
    limit = n if isinstance(n, Column) else F.lit(n)
    salts = _salt_buckets(df, salt_buckets)
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    inner = Window.partitionBy(*by, "_salt").orderBy(*order)
    for level in sorted({salts, min(salts, MOST_SUB_GROUPS)}, reverse=True):
        df = (
            df.withColumn("_salt", F.pmod(row_hash, F.lit(level)))
            .withColumn("_sub_rank", F.row_number().over(inner))
            .where(limit.isNull() | (F.col("_sub_rank") <= limit))
            .drop("_salt", "_sub_rank")
        )
    return df


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int | Column,
    rank_col: str = "rank",
    salt_buckets: int | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with ranks 1..n.

    ``n`` may be a column, giving a per-row limit constant within each group
    (such as a run's row cap). Rows that tie on ``order`` are ranked in an
    arbitrary but fixed way; add tie-breakers to ``order`` to pin them.
    """
    by = list(by)
    limit = n if isinstance(n, Column) else F.lit(n)
    survivors = prune_to_top_n(df, by, order, limit, salt_buckets)
    outer = Window.partitionBy(*by).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(outer)).where(F.col(rank_col) <= limit)


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """``row_number()`` within each group of ``by`` along ``order``, for groups of any size.

    Group keys are compared null-safely, so a NULL key forms one group. The
    range assignment is checkpointed before it is used twice: range bounds
    come from sampling the input, and two evaluations of the same plan may
    sample differently laid-out partitions, so both the numbering and the
    offset table must read one stored assignment.
    """
    by = list(by)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *[F.col(c) for c in by], *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", *by).orderBy(*order))
    )
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*by, "_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col("_range").alias("_k_range"), "_offset")
    )
    cond = F.col("_range") == F.col("_k_range")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return (
        local.join(offsets, cond, "inner")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset", "_k_range", *[f"_k_{c}" for c in by])
    )


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Global row numbers 1..n along ``order``, computed in parallel."""
    return number_rows(df.withColumn("_all", F.lit(0)), ["_all"], order, rank_col).drop("_all")


def first_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows along ``order`` with ranks 1..n (a top-k, not a sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
