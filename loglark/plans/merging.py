"""Merging the log files of many servers into one log per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglark.functions import iso_date
from loglark.operators.parse import parse_records, unparsed_lines
from loglark.operators.sessions import with_instant
from loglark.sources import files
from loglark.sources.scratch import scratch_path


def _plain_name(name: Column) -> Column:
    """A folder's or file's name without the ``_`` that hides it, percent codes decoded."""
    name = F.regexp_replace(name, "^_", "")
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def merge_server_logs(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Merge all files below ``path``, which has a folder per server, in time order.

    Writes the lines of each UTC day as plain text to ``<out_dir>/days/day=<day>``,
    whose files continue each other in order of their names, and lines without a
    record or a valid time to ``<out_dir>/set_aside`` (``file, place, text, reason``).
    Lines of one instant are in order of server, file name and place in the file.

    Returns ``day, position, server, instant, text``. A day's lines may lie in many
    tasks: they are numbered in each, from how many the tasks before hold."""
    lines = files.read_placed_lines(spark, path).select(
        "*", _plain_name(F.regexp_extract("file", "^([^/]*)/", 1)).alias("server"),
        _plain_name(F.substring_index("file", "/", -1)).alias("name"))
    # Stored, since the files would otherwise be read and parsed again for each use:
    # undated lines, the bounds of the sort, and the sort.
    stored = scratch_path(spark, "parsed-logs")
    parse_records(lines, ("server", "name", "file", "place", "text")).select(
        "server", "name", "file", "place", "text", "datetime", "offset_seconds").write.parquet(stored)
    parsed = spark.read.parquet(stored)
    unparsed = unparsed_lines(lines.select(
        F.col("place").alias("line_id"), F.col("file").alias("batch_id"), F.lit(None).alias("line_no"), "text"))
    unparsed.select(F.col("batch_id").alias("file"), F.col("line_id").alias("place"), "text", "reason").union(
        parsed.where("datetime IS NULL").select("file", "place", "text", F.lit("undated"))).write.parquet(f"{out_dir}/set_aside")

    merged = scratch_path(spark, "merged-log")
    with_instant(parsed).select("server", "name", "file", "place", "text", "instant").orderBy(
        "instant", "server", "name", "file", "place").select(
        iso_date(F.col("instant")).alias("day"), "server", "instant", "text",
        F.monotonically_increasing_id().alias("id")).write.parquet(merged)
    rows = spark.read.parquet(merged).withColumn("task", F.shiftright("id", 33))
    rows.orderBy("day", "id").select("text", "day").write.partitionBy("day").option("lineSep", "\n").text(f"{out_dir}/days")

    tasks = rows.groupBy("day", "task").agg(F.min("id").alias("first"), F.count("id").alias("n"))
    before = F.sum("n").over(Window.partitionBy("day").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("day", "task", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return rows.join(tasks, ["day", "task"]).select("day", (F.col("id") + F.col("shift")).alias("position"), "server", "instant", "text")
