"""Which landing of each file is current, and the lines it holds.

Files are landed under a name; landing a name again replaces the earlier file
(the first landing is often cut short). The current landing of a name is the
one with the latest ``landed_at``, ties going to the larger ``batch_id``.

``log_batches`` has one row per file, so it is orders of magnitude smaller than
``log_lines``. The current landings are resolved with a grouped ``max_by``
(partial aggregation, no window) and applied with a semi-join; Spark's size
estimate decides whether that join is broadcast, and falls back to a shuffle
join beyond ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions import lenient_utf8



def _latest():
    """Ordering key of landings: later landed_at wins, then the larger batch_id."""
    return F.struct("landed_at", "batch_id")


def current_landing_ids(batches: DataFrame) -> DataFrame:
    """``batch_id`` of the current landing of every ``batch_name``."""
    return (
        batches.groupBy("batch_name")
        .agg(F.max_by("batch_id", _latest()).alias("batch_id"))
        .select("batch_id")
    )


def current_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines of the current landing of each file name; replaced landings drop out."""
    return lines.join(current_landing_ids(batches), "batch_id", "left_semi")


def decode_lines(lines: DataFrame) -> DataFrame:
    """``line_id, batch_id, line_no, text``: the line bytes decoded leniently."""
    return lines.select("line_id", "batch_id", "line_no", lenient_utf8(F.col("line")).alias("text"))


def current_texts(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Decoded lines of the current landings: the input of every parse job."""
    return decode_lines(current_lines(lines, batches))


def effective_landings(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per file name: its current landing, how often it was landed,
    the current landing's line count and the lines of replaced landings."""
    per_batch = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    landed = batches.join(per_batch, "batch_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    named = landed.groupBy("batch_name").agg(
        F.max_by("batch_id", _latest()).alias("batch_id"),
        F.max_by("landed_at", _latest()).alias("landed_at"),
        F.count(F.lit(1)).alias("landings"),
        F.max_by("n", _latest()).alias("lines"),
        F.sum("n").alias("all_lines"),
    )
    return named.select(
        "batch_name",
        "batch_id",
        "landed_at",
        "landings",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("all_lines") - F.col("lines")).cast("bigint").alias("replaced_lines"),
    )
