"""The corpus pipeline keeps clean documents and drops each kind of unwanted one."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_a_small_corpus(spark, small_lake):
    docs = spark.read.parquet(f"{small_lake}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_lake)
        assert kept.columns == docs.columns
    encoded = corpus_pipeline.run(spark, small_lake)
    assert 0.5 * docs.count() < encoded.count() <= docs.count()
    assert encoded.where("NOT round_trip").isEmpty()


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(None, "said twice without an id"), (None, "said twice without an id"), (7, "the same row again"), (7, "the same row again"), (8, "only once")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.text for r in kept.collect()) == ["only once", "said twice without an id", "the same row again"]


def test_stages_keep_extra_columns_whatever_their_names(spark, small_lake):
    names = ["row", "_row", "key", "doc", "fingerprint", "component_id", "score", "ids", "fp"]
    docs = spark.read.parquet(f"{small_lake}/documents.parquet")
    named = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, named, small_lake)
        assert kept.columns == named.columns
        assert kept.where(" OR ".join(f"`{name}` != concat('{name}', doc_id)" for name in names)).isEmpty()
