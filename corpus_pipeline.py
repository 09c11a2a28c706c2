"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, with all their columns; the last returns their
token pieces and places in sequences. The first stage sees to it that every row
has a doc_id of its own, which the later ones rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.llm import decontamination, exact_dedup, jobs, near_dedup, quality_classifier
from loglark.sources.scratch import checkpoint_root, scratch_path
from loglark.sources.tables import read_table


#: Shorter passages of a benchmark, such as a name or a date, also occur by chance
#: and don't cost a document its place.
LEAK_BYTES = 50


def _keep(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` whose doc_id is in ``ids`` (``left_anti``: is not). The ids are
    broadcast while they are few; else both sides are shuffled."""
    ids = ids.select("doc_id").distinct().checkpoint()
    few = F.broadcast(ids) if ids.count() <= near_dedup.BROADCAST_ROWS else ids
    return docs.join(few, "doc_id", how).select(docs.columns)


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id of its own for every row, as documents are judged and
    removed by it. Rows without one, and all that share one, get new ids below
    any in the table; others keep theirs."""
    checkpoint_root(docs.sparkSession)
    counts = docs.groupBy("doc_id").count().checkpoint()
    shared = counts.where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_shared"))
    if shared.isEmpty():
        return docs
    if shared.count() <= near_dedup.BROADCAST_ROWS:
        shared = F.broadcast(shared)
    lowest = min(counts.agg(F.min("doc_id")).first()[0] or 0, 0)
    same = F.col("doc_id").eqNullSafe(F.col("_shared"))
    # Stored, so that a row has the same new id whenever it is read.
    new = docs.join(shared, same, "left_semi").withColumn("doc_id", F.lit(lowest) - 1 - F.monotonically_increasing_id()).checkpoint()
    return docs.join(shared, same, "left_anti").unionByName(new)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, doesn't reject."""
    docs = with_ids(docs)
    features = quality_classifier.document_features(docs).checkpoint()
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(features, labels)
    rejected = quality_classifier.score(features, model).where(F.col("score") < jobs.QUALITY_CUT)
    return _keep(docs, rejected, "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text: the smallest doc_id."""
    return _keep(docs, exact_dedup.copy_groups(docs).where(~F.col("kept")), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    return _keep(docs, near_dedup.near_copy_groups(docs).where(~F.col("kept")), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str, least_bytes: int = LEAK_BYTES) -> DataFrame:
    """Documents without a passage of ``benchmark`` of at least ``least_bytes``."""
    checkpoint_root(spark)
    found = decontamination.benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return _keep(docs, found.where(F.col("end") - F.col("start") >= least_bytes), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``. What a stage keeps is written to the shared
    scratch folder and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{k}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
