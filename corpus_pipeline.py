"""Prepare a document corpus for training, in stages that each filter or encode what the last one kept.

Documents in no recognisable language, toxic ones, near-duplicates and those that hold benchmark
items go; the rest is encoded. Each stage is a function of ``(spark, docs, sf_dir)``. All but the
last return the columns of ``docs`` unchanged, extra ones included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.byte_bpe import ByteBpe, encode_checked
from postlake.llm.decontamination import leaked_items, question_and_answer
from postlake.llm.language import fit_language_model, predict_language
from postlake.llm.near_duplicates import near_duplicate_groups
from postlake.llm.toxicity import fit_toxicity_model, toxicity
from postlake.sources.lake import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language the classifier can't tell."""
    return docs.where(~predict_language(fit_language_model(docs), "text")["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(model, "text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).checkpoint()
    key = F.struct(F.col("doc.doc_id").isNull().alias("unknown"), "doc.doc_id", "row").alias("key")
    groups = near_duplicate_groups(rows.select(key, "doc.text"), id_col="key", shingle=4, most_bits=4)
    kept = groups.where(F.col("key") == F.col("component_id")).select("key.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, question and answer."""
    items = question_and_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(leaked_items(docs, items)) == 0)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    bpe = ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = docs.select("doc_id", encode_checked(bpe, "text").alias("_found"))
    return found.select("doc_id", "_found.ids", F.size("_found.ids").cast("long").alias("n_tokens"), "_found.round_trip")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
