"""The text-preparation jobs over a data folder's tables, each a function
``(spark, data_dir) -> DataFrame``.

``documents`` has ``doc_id, text``; ``labels`` has ``doc_id, quality, toxic``.
Models learn from the labels of four fifths of the documents, chosen by the
CRC-32 of doc_id; ``held_out`` marks the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.llm import (
    decontamination, exact_dedup, jaccard_join, near_dedup, ngram_model, packing, quality_classifier, substring_dedup,
    toxicity, url_filter,
)
from loglark.sources.scratch import checkpoint_root
from loglark.sources.tables import read_table

QUALITY_CUT = 0.3
TOXICITY_CUT = 0.5


def _remainder(divisor: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def _training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(_remainder(5) != 0).select("doc_id", F.col(label).alias("label"))


def _judged(scores: DataFrame, cut: float, *more: str) -> DataFrame:
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= cut).cast("int").alias("predicted"), *more)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability of every document."""
    checkpoint_root(spark)
    features = quality_classifier.document_features(read_table(spark, data_dir, "documents")).checkpoint()
    model = quality_classifier.train(features, _training_labels(spark, data_dir, "quality"))
    return _judged(quality_classifier.score(features, model), QUALITY_CUT)


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of identical texts; the largest doc_id stays."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"), keep="largest")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity probability and toxic passages of every document."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, _training_labels(spark, data_dir, "toxic"))
    return _judged(toxicity.score(docs, model), TOXICITY_CUT, "passages")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, on two-word shingles."""
    return near_dedup.near_copy_groups(read_table(spark, data_dir, "documents"), shingle_words=2)


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group, linked by a similarity of at least 85% of
    their four-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def packed(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Token pieces of ``docs``, with a CRC-32 of their ids, and their places in
    sequences of 2048. ``vocabulary_dir`` (else the environment's TOKENIZER_DIR)
    holds the vocabulary on every worker."""
    checkpoint_root(docs.sparkSession)
    ranks = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(docs, ranks)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint())


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packed(read_table(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = ngram_model.train(docs.where(_remainder(7) != 2))
    return ngram_model.score(docs, model).select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold texts of the benchmark."""
    return decontamination.benchmark_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated 100-byte passages."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
