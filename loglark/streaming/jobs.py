"""Continuous parsing and counting of landed lines.

The source is a folder where landed line files arrive as Parquet
(``line_id, batch_id, line_no, line``) with a fixed schema, never inferred.
Every job keeps its progress in a checkpoint folder, so it can be stopped and
started again at any point without losing or repeating lines:

- :func:`start_parse_to_table` appends parsed rows to a Parquet table through
  the file sink, whose commit log makes each micro-batch land exactly once.
- :func:`start_requests_per_day` and :func:`start_status_per_hour` keep running
  counts in state and write all of them after each micro-batch. Two folders take
  turns, so one complete result is always there while the other is replaced, and
  a batch that is replayed after a restart replaces only its own folder.

No watermark is set: the counts must include lines that arrive long after
their time, so state keeps one row per day (or per hour and status), which
grows with the calendar, not with the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglark.operators.parse import parse_records
from loglark.operators.sessions import with_instant
from loglark.sources.files import is_missing_path
from loglark.sources.landings import decode_lines

LINE_SCHEMA = "line_id BIGINT, batch_id BIGINT, line_no INT, line BINARY"
PARSED_TABLE_COLUMNS = ("line_id", "batch_id", "host", "datetime", "date", "request", "path", "status", "size")


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_parse_to_table(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Parse every arriving line once and append it to the parsed table."""
    parsed = parse_records(decode_lines(line_stream(spark, source_dir))).select(*PARSED_TABLE_COLUMNS)
    writer = (
        parsed.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _write_epoch(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # One file, so that readers see all of a result or nothing. The counts are
        # shuffled to it: coalesced, one task would hold the state of all partitions.
        batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).repartition(1).write.mode("overwrite").parquet(f"{out_dir}/turn={epoch_id % 2}")

    return write


def _start_counts(counts: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_epoch(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_requests_per_day(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running requests per logged day (wall clock); undated lines left out."""
    parsed = parse_records(decode_lines(line_stream(spark, source_dir)))
    counts = parsed.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("count"))
    return _start_counts(counts, out_dir, checkpoint_dir, available_now)


def start_status_per_hour(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Requests per UTC hour window of the instant and status."""
    rows = with_instant(parse_records(decode_lines(line_stream(spark, source_dir))))
    counts = rows.groupBy(F.window("instant", "1 hour").alias("w"), "status").agg(F.count(F.lit(1)).alias("requests"))
    shaped = counts.select(F.col("w.start").alias("window_start"), "status", "requests")
    return _start_counts(shaped, out_dir, checkpoint_dir, available_now)


def read_latest_counts(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest complete result (``schema`` has its columns)."""
    try:
        written = spark.read.schema(schema + ", epoch BIGINT").parquet(out_dir)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
    return written.where(F.col("epoch") == written.agg(F.max("epoch")).scalar()).drop("epoch", "turn")
