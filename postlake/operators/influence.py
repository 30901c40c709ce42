"""Ranking authors by the replies they draw, on the graph of who replies to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
ROUNDS_PER_CHECKPOINT = 4


def reply_graph(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Authors, and (``author``, ``target``, ``replies``) between different ones.

    A post's author and parent are the smallest its stored versions name.
    """
    posts = archive.groupBy("id").agg(F.min("user.username").alias("author"), F.min("inReplyToTweetId").alias("parent"))
    posts = posts.where(F.col("author").isNotNull()).checkpoint()
    parents = posts.select(F.col("id").alias("parent"), F.col("author").alias("target"))
    replies = posts.join(parents, "parent").where(F.col("author") != F.col("target"))
    return posts.select("author").distinct(), replies.groupBy("author", "target").agg(F.count(F.lit(1)).alias("replies"))


def author_influence(archive: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Each author's ``replies_received`` and ``influence``, in which replies of influential authors weigh more.

    An author passes ``DAMPING`` of their influence on to those they reply to, in proportion to the
    replies; the rest, and all of it if they reply to nobody, goes to everybody alike. What goes to
    everybody is the same for each, so it only scales the result. The rounds therefore start with
    1 for each author, pass on just what came in with the last round, and scale the sums at the end.
    They end when a round would add less than ``tolerance`` of what each author has, with a margin
    for the rounds after it. Authors who draw no replies leave after the first.
    """
    authors, edges = reply_graph(archive)
    sent = edges.groupBy("author").agg(F.sum("replies").alias("sent"))
    shares = edges.join(sent, "author").select("author", "target", "replies", (DAMPING * F.col("replies") / F.col("sent")).alias("share")).checkpoint()
    total = authors.select("author", F.lit(1.0).alias("influence"), F.lit(1.0).alias("added")).checkpoint()
    while True:
        for _ in range(ROUNDS_PER_CHECKPOINT):
            passed = total.where("added > 0").join(shares, "author").groupBy(F.col("target").alias("author")).agg(F.sum(F.col("added") * F.col("share")).alias("new"))
            new = F.coalesce("new", F.lit(0.0))
            total = total.join(passed, "author", "left").select("author", (F.col("influence") + new).alias("influence"), new.alias("added"))
        total = total.checkpoint()
        largest = total.agg(F.max(F.col("added") / F.col("influence"))).first()[0]
        if largest is None or largest <= tolerance * (1 - DAMPING):
            break
    received = shares.groupBy(F.col("target").alias("author")).agg(F.sum("replies").alias("received"))
    everything = total.agg(F.sum("influence")).scalar()
    return total.join(received, "author", "left").select(
        F.col("author").alias("username"), F.coalesce("received", F.lit(0)).alias("replies_received"), (F.col("influence") / everything).alias("influence")
    )
