"""Hashtag reports: daily mentions, bursts, co-occurring pairs, heavy hitters and what a hashtag is worth.

Hashtags are compared lower-cased with no other normalization, so composed
and decomposed accents stay different tags. Counts are of distinct posts:
a post fetched again or under several search tags counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import lower_tag_set, lower_tags_no_nulls, post_day
from postlake.operators.ranking import top_n_per_group

# Pieces of a text that name a hashtag, an account or a link, and words: a letter and what letters and accents follow.
_NO_WORDS = r"(?U)(?<!\S)(?:[#@]|http)\S*"
_WORD = r"(?<![\p{L}\p{M}])\p{L}[\p{L}\p{M}]*"

# Pairs (a, b) with a < b from a sorted, duplicate-free array of tags.
_PAIRS = (
    "flatten(transform(_tags, (a, i) -> "
    "transform(slice(_tags, i + 2, greatest(size(_tags) - i - 1, 0)), "
    "b -> named_struct('tag_a', a, 'tag_b', b))))"
)


def hashtag_daily_mentions(bronze: DataFrame) -> DataFrame:
    """Per lower-cased hashtag and valid post day: distinct posts mentioning it."""
    return (
        bronze.where(F.col("post_id").isNotNull())
        .withColumn("post_day", post_day("posted_at_raw"))
        .where(F.col("post_day").isNotNull())
        .select("post_id", "post_day", F.explode(lower_tags_no_nulls("hashtags")).alias("hashtag"))
        .groupBy("hashtag", "post_day")
        .agg(F.count_distinct("post_id").alias("posts"))
    )


def hashtag_bursts(bronze: DataFrame, times: float = 3.0, least: int = 10, days: int = 28) -> DataFrame:
    """Days on which a hashtag suddenly trends.

    It has at least ``least`` posts and ``times`` its usual number, which is its daily mean over the
    ``days`` calendar days before, quiet ones included. A new hashtag needs only ``least`` posts.
    """
    daily = hashtag_daily_mentions(bronze).withColumn("post_day", F.to_date("post_day"))
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("post_day")).rangeBetween(-days, -1)  # a row per day
    usual = F.coalesce(F.sum("posts").over(before), F.lit(0)) / F.lit(float(days))
    return daily.withColumn("usual_posts", usual).where((F.col("posts") >= least) & (F.col("posts") >= times * F.col("usual_posts")))


def hashtag_lift(bronze: DataFrame, least_authors: int = 10) -> DataFrame:
    """How many times more likes posts with a hashtag earn than other posts of the same authors.

    Compares geometric means of 1 + likes within each author who has posts of both kinds, so popular
    authors weigh no more than others. A post's author is the smallest name it was stored under, its
    likes their highest count. Hashtags of fewer than ``least_authors`` such authors are left out.
    """
    posts = (
        bronze.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.min("username").alias("_author"), F.max("like_count").alias("_peak"))
        .where(F.col("_author").isNotNull() & F.col("_peak").isNotNull())
        .select("post_id", "_author", F.log1p(F.greatest("_peak", F.lit(0))).alias("_likes"))
    )
    sums = [F.count(F.lit(1)).alias("_n"), F.sum("_likes").alias("_sum")]
    tagged = post_tag_pairs(bronze).where(F.col("hashtag") != "").join(posts, "post_id").groupBy("hashtag", "_author").agg(*sums)
    every = posts.groupBy("_author").agg(F.count(F.lit(1)).alias("_all"), F.sum("_likes").alias("_total"))
    others = (F.col("_total") - F.col("_sum")) / (F.col("_all") - F.col("_n"))
    compared = tagged.join(every, "_author").where("_all > _n").select("hashtag", (F.col("_sum") / F.col("_n") - others).alias("_gain"))
    lifts = compared.groupBy("hashtag").agg(F.count(F.lit(1)).alias("authors"), F.exp(F.avg("_gain")).alias("lift"))
    return lifts.where(F.col("authors") >= least_authors)


def post_tag_pairs(bronze: DataFrame) -> DataFrame:
    """Distinct (post_id, hashtag) pairs: each post's tag set over all its rows."""
    return (
        bronze.where(F.col("post_id").isNotNull())
        .select("post_id", F.explode(lower_tag_set("hashtags")).alias("hashtag"))
        .distinct()
    )


def hashtag_cooccurrence(bronze: DataFrame) -> DataFrame:
    """Per pair of hashtags (tag_a < tag_b): distinct posts whose tag set holds both.

    Each post's set is assembled once, pairs are generated inside the set
    (bounded by the tags one post carries), and pair counts are combined
    map-side before the shuffle.
    """
    sets = post_tag_pairs(bronze).groupBy("post_id").agg(
        F.array_sort(F.collect_list("hashtag")).alias("_tags")
    )
    pairs = sets.select(F.explode(F.expr(_PAIRS)).alias("_p")).select("_p.tag_a", "_p.tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def approx_top_hashtags(bronze: DataFrame, support: float = 0.01) -> DataFrame:
    """Hashtags on at least ``support`` of the distinct posts, with their post counts.

    Counts are exact (distinct post and tag pairs, combined map-side), which
    is within any error bound; the share threshold is a scalar subquery.
    """
    posts = bronze.where(F.col("post_id").isNotNull())
    pairs = posts.select("post_id", F.explode(lower_tags_no_nulls("hashtags")).alias("hashtag")).distinct()
    total = bronze.where(F.col("post_id").isNotNull()).agg(F.count_distinct("post_id")).scalar()
    counts = pairs.groupBy("hashtag").agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= F.lit(support) * total).select(
        "hashtag", F.col("_c").cast("double").alias("posts_estimate")
    )


def tag_word_cloud(bronze: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` words that set each searched tag's posts apart from those of other tags.

    A word weighs as much as the number of the tag's posts that hold it, times the logarithm of how
    many tags there are for each tag that uses it. A word that every tag uses weighs nothing and is
    left out. Ties go to the smaller word.
    """
    texts = bronze.where(F.col("post_id").isNotNull() & F.col("text").isNotNull()).select("search_tag", "post_id", "text")
    # A post's texts are brought together before they are cut into words, as the words take up far more memory.
    posts = texts.groupBy("search_tag", "post_id").agg(F.array_join(F.collect_set("text"), "\n").alias("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.regexp_replace("text", _NO_WORDS, " ")), F.lit(_WORD), 0))
    counts = posts.select("search_tag", F.explode(words).alias("word")).groupBy("search_tag", "word").agg(F.count(F.lit(1)).alias("posts"))
    used = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_tags"))
    every = texts.agg(F.count_distinct("search_tag")).scalar()
    weighed = counts.join(used, "word").where(F.col("_tags") < every).withColumn("weight", F.col("posts") * F.ln(every / F.col("_tags")))
    top = top_n_per_group(weighed, ["search_tag"], [F.col("weight").desc(), F.col("word").asc()], n)
    return top.select("search_tag", "rank", "word", "posts", "weight")
