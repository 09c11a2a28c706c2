"""Exact deduplication of documents by content.

Two texts are copies when they are identical after lower-casing A-Z. Documents
are grouped by a 128-bit hash of that text; groups of one are settled by their
small hash rows alone. In the other groups the texts themselves are compared
(they are a grouping key), so a hash collision cannot join different texts.

A group may hold a large share of all rows: counts combine inside each task
before the shuffle, and identical texts of a task travel as one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglark.sources.scratch import checkpoint_root

#: Up to this many repeated hashes are broadcast, so that only copies are shuffled.
BROADCAST_ROWS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def copy_groups(docs: DataFrame, keep: str = "smallest", content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every document with its group of copies: ``doc_id, keep_id, group_size,
    kept, text_sha256``.

    ``keep`` says whether the row with the ``smallest`` or the ``largest``
    doc_id stays. Null texts count as empty, and empty texts are copies of each
    other; other columns are ignored. An empty table gives an empty result. If
    a doc_id repeats, each of its rows is judged and returned.
    """
    checkpoint_root(docs.sparkSession)
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select("doc_id", normalised(F.col("text")).alias("_text"))
    rows = texts.select(
        "doc_id", content_hash(F.col("_text")).alias("_hash"), F.sha2("_text", 256).alias("text_sha256")).checkpoint()
    repeated = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    few = F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated
    compared = (
        texts.withColumn("_hash", content_hash(F.col("_text")))
        .join(few, "_hash", "left_semi")
        .groupBy("_hash", "_text")
        .agg(best("doc_id").alias("_id"), F.count(F.lit(1)).alias("_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "_id", "_size")
    )
    return (
        rows.join(compared, ["_hash", "text_sha256"], "left")
        .select(
            "doc_id",
            F.coalesce("_id", "doc_id").alias("keep_id"),
            F.coalesce("_size", F.lit(1)).cast("bigint").alias("group_size"),
            (F.coalesce("_id", "doc_id") == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )
