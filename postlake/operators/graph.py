"""Graph reports: hashtag clusters and reply-chain roots, as iterated DataFrame joins.

Both algorithms need O(log n) rounds rather than one round per hop of the
longest path, and each round is a plain aggregate or join. Every round's
result is checkpointed to the session's shared checkpoint directory, so
lineage stays short and a lost executor only recomputes one round.

* Connected components use the alternating large-star / small-star rounds of
  Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
  Each round computes, per node, the minimum of a neighbourhood with a
  combinable ``min`` aggregate and re-links edges with a join, so a hub
  hashtag linked to millions of others is never gathered into one task.
* Reply roots use pointer jumping: every post points at an ancestor and a hop
  count; each round replaces the pointer by the pointer's pointer and adds
  the hop counts, doubling the distance covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import lower_tag_set


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def hashtag_links(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (distinct lower-cased hashtags) and star edges linking each array to its smallest tag.

    Linking every tag of an array to the array's minimum connects the same
    components as linking all pairs, with edges linear in the array size.
    """
    sets = bronze.select(lower_tag_set("hashtags").alias("_t")).where(F.size("_t") > 0)
    nodes = sets.select(F.explode("_t").alias("node")).distinct()
    edges = (
        sets.where(F.size("_t") > 1)
        .select(F.array_min("_t").alias("dst"), F.explode("_t").alias("src"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    return nodes, edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.min("dst").alias("_m")).select(
        "src", F.least("src", "_m").alias("_m")
    )
    linked = both.join(mins, "src").where(F.col("dst") > F.col("src"))
    return linked.select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    mins = oriented.groupBy("src").agg(F.min("dst").alias("_m"))
    linked = oriented.join(mins, "src").select(F.col("dst").alias("src"), "_m")
    to_min = linked.select("src", F.col("_m").alias("dst")).unionByName(
        mins.select("src", F.col("_m").alias("dst"))
    )
    return to_min.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node of its component: (node, component).

    ``edges`` holds undirected (src, dst) links between nodes. Rounds repeat
    until a large-star round changes no edge.
    """
    current = _cut(edges.select("src", "dst"))
    for _ in range(max_rounds):
        large = _cut(_large_star(current))
        small = _cut(_small_star(large))
        changed = (
            small.join(current, ["src", "dst"], "left_anti").limit(1).count()
            + current.join(small, ["src", "dst"], "left_anti").limit(1).count()
        )
        current = small
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    parents = current.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(parents, nodes["node"] == parents["src"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def hashtag_components(bronze: DataFrame) -> DataFrame:
    """Per lower-cased hashtag: the smallest tag of its co-occurrence component and its size."""
    nodes, edges = hashtag_links(bronze)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("hashtag"), "component", "component_size"
    )


def reply_thread_depth(archive: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per archived id: the root of its reply chain and the links followed to reach it.

    A post's parent is its smallest non-NULL ``inReplyToTweetId``; a post
    without a parent, or whose parent is not archived, is a root at depth 0.
    Chains that run into a cycle give NULL root and depth: after a pointer's
    hop count exceeds the number of posts it cannot be on a path to a root.
    """
    parents = archive.groupBy("id").agg(F.min("inReplyToTweetId").alias("_parent"))
    known = parents.select(F.col("id").alias("_known"))
    linked = parents.join(known, parents["_parent"] == known["_known"], "left")
    nodes = _cut(
        linked.select(
            "id",
            F.when(F.col("_known").isNull(), F.col("id")).otherwise(F.col("_parent")).alias("ptr"),
            F.when(F.col("_known").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
            F.col("_known").isNull().alias("is_root"),
        )
    )
    total = nodes.count()
    state = _cut(
        nodes.alias("a")
        .join(nodes.alias("b"), F.col("a.ptr") == F.col("b.id"))
        .select("a.id", "a.ptr", "a.dist", "a.is_root", F.col("b.is_root").alias("at_root"))
    )
    for _ in range(max_rounds):
        pending = ~F.col("at_root") & (F.col("dist") <= total)
        if state.where(pending).isEmpty():
            break
        hop = state.select(
            F.col("id").alias("_id"),
            F.col("ptr").alias("_ptr"),
            F.col("dist").alias("_dist"),
            F.col("at_root").alias("_at_root"),
        )
        active = state.where(pending)
        stepped = active.join(hop, active["ptr"] == hop["_id"]).select(
            "id",
            F.col("_ptr").alias("ptr"),
            (F.col("dist") + F.col("_dist")).alias("dist"),
            "is_root",
            F.col("_at_root").alias("at_root"),
        )
        state = _cut(state.where(~pending).unionByName(stepped))
    else:
        raise RuntimeError("reply chains did not resolve")
    resolved = F.col("at_root") | F.col("is_root")
    return state.select(
        "id",
        F.when(resolved, F.col("ptr")).alias("root_id"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
    )
