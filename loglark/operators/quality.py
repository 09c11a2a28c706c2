"""Load validation: per-landing parse statistics and repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions import field, is_blank, is_record, log_parts, parse_log_time, size_value
from loglark.sources.scratch import checkpoint_root

#: Up to so many repeated hashes are broadcast, so that only repeated texts are shuffled.
BROADCAST_HASHES = 2_000_000

def parse_quality_per_landing(texts: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per landing (replaced and empty ones included): lines, parsed
    (starts with a record), full_match (is a record end to end), blank,
    undated (parsed, time unreadable) and bad_size (parsed, size not numeric)."""
    matched = texts.select(
        "batch_id",
        is_record(log_parts(F.col("text"))).alias("parsed"),
        log_parts(F.col("text")).alias("_f"),
        is_record(log_parts(F.col("text"), full=True)).alias("full_match"),
        is_blank(F.col("text")).alias("blank"),
    )
    flagged = matched.select(
        "batch_id", "parsed", "full_match", "blank",
        (F.col("parsed") & parse_log_time(field(F.col("_f"), "time")).isNull()).alias("undated"),
        (F.col("parsed") & size_value(field(F.col("_f"), "size")).isNull()).alias("bad_size"),
    )
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col(c), F.lit(1))).alias(c) for c in ("parsed", "full_match", "blank", "undated", "bad_size")],
    )
    counts = ("lines", "parsed", "full_match", "blank", "undated", "bad_size")
    return batches.select("batch_id", "batch_name").join(per_batch, "batch_id", "left").select(
        "batch_id", "batch_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def duplicate_lines(texts: DataFrame) -> DataFrame:
    """Texts occurring in at least two lines, with their count and first line_id.

    Most lines occur once, so their hashes are counted first, and only texts with
    a repeated hash are grouped. Both steps combine map-side: even a text that
    makes up a large share of all lines costs one partial row per task.
    """
    checkpoint_root(texts.sparkSession)
    hashed = texts.select("line_id", "text", F.xxhash64("text").alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash").checkpoint()
    few = F.broadcast(again) if again.count() <= BROADCAST_HASHES else again
    return (
        hashed.join(few, "_hash", "left_semi")
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_id").alias("first_line_id"))
        .where(F.col("occurrences") >= 2)
    )
