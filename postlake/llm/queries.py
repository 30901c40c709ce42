"""The package's operations over a corpus folder of ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Every query is a function of ``(spark, root)`` and covers its whole table. Models learn from fixed
folds of the documents, given by a checksum of the id, and the rest is marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.byte_bpe import ByteBpe, encode_digests
from postlake.llm.decontamination import leaked_items, question_and_answer
from postlake.llm.divergence import source_divergence
from postlake.llm.language import fit_language_model, predict_language
from postlake.llm.language_model import score_texts
from postlake.llm.licenses import find_licenses, license_templates
from postlake.llm.near_duplicates import near_duplicate_groups
from postlake.llm.neighbours import nearest_neighbours
from postlake.llm.packing import cut_documents, pack_pieces
from postlake.llm.token_files import read_token_files, tokenize_short, write_token_files
from postlake.llm.toxicity import fit_toxicity_model, toxicity
from postlake.llm.url_filter import judge_urls, url_host, url_path
from postlake.sources.lake import new_work_dir

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, 0 to ``folds - 1``; a missing id counts as the empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The host and path of each page's URL, the rule of ``URL_RULES`` that fits it, and whether it may stay."""
    judged = judge_urls(spark, URL_RULES, "url")
    pages = _table(spark, root, "pages").select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), judged.alias("found"))
    return pages.select("page_id", "host", "path", "found.rule", "found.verdict")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every row whose id is divisible by 20."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    return find_licenses(_table(spark, root, "documents"), license_templates(spark))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of each document, by a model of six sevenths of them and by word frequencies."""
    documents = _table(spark, root, "documents")
    held_out = _fold(7) == 2
    scores = score_texts(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the bytes they decode to."""
    bpe = ByteBpe.load(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return _table(spark, root, "documents").select("doc_id", encode_digests(bpe, "text").alias("found")).select("doc_id", "found.*")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint over 4-word shingles and its group at 4 differing bits or fewer."""
    groups = near_duplicate_groups(_table(spark, root, "documents"), shingle=4, most_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for each benchmark item found in a document, with its score and overlaps."""
    documents = _table(spark, root, "documents")
    hits = leaked_items(documents, question_and_answer(_table(spark, root, "benchmark")))
    return documents.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of them."""
    documents = _table(spark, root, "documents")
    held_out = _fold(4) == 2
    model = fit_language_model(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), predict_language(model, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected"
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document, with labels learned from four fifths of them."""
    documents = _table(spark, root, "documents")
    held_out = _fold(5) == 0
    model = fit_toxicity_model(documents, _table(spark, root, "labels").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity(model, "text").alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from newly written token files."""
    work = new_work_dir(spark, "tokens")
    ids = tokenize_short(_tokenizer_file("byte_bpe_50k.json"), "text", end=2)
    _table(spark, root, "documents").select("doc_id", ids.alias("ids")).write.parquet(f"{work}/ids")
    write_token_files(spark.read.parquet(f"{work}/ids"), f"{work}/files")
    return read_token_files(spark, f"{work}/files").select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = cut_documents(_table(spark, root, "documents"), file.read(), capacity=2048, end=0)
    placed = pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=2048)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and the terms that mark it."""
    return source_divergence(_table(spark, root, "documents"))
