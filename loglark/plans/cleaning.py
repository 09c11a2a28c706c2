"""Cleaning landings as they arrive.

The output folder holds, per run, the new records as plain text lines, and the
hash and landing of each. A run compares only hashes with those of earlier runs,
so records that are already written are neither read nor rewritten. The number of
files depends on the records, not on the landings. The landings of a run are
recorded last: what a stopped run left behind is ignored, and its landings are
cleaned again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.operators.clean import record_lines
from loglark.sources import files, landings, tables
from loglark.sources.scratch import checkpoint_root, scratch_path


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier runs have written, or no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not files.is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def _finished(spark: SparkSession, out: str) -> DataFrame:
    return stored_rows(spark, f"{out}/landings", "run STRING, batch_id BIGINT")


def _hash(line: Column) -> Column:
    return F.unhex(F.md5(line))


def clean_landings(spark: SparkSession, lines: DataFrame, batches: DataFrame, out: str) -> int:
    """Clean the landings of ``batches`` that ``out`` doesn't hold yet and add
    their new records. Returns the number of landings cleaned.

    A record belongs to the first landing that gave it, by landed_at, then
    batch_id. Runs must get landings in that order, however many at a time."""
    checkpoint_root(spark)
    done = _finished(spark, out)
    pending = batches.join(done, "batch_id", "left_anti").select("batch_id", "landed_at").checkpoint()
    count = pending.count()
    if not count:
        return 0
    run = f"run-{uuid.uuid4().hex}"
    records = record_lines(landings.decode_lines(lines.join(pending, "batch_id", "left_semi")), "batch_id").join(pending, "batch_id")
    first = records.groupBy("line").agg(F.min(F.struct("landed_at", "batch_id")).alias("_first"))
    known = stored_rows(spark, f"{out}/hashes", "hash BINARY, run STRING").join(done.select("run").distinct(), "run", "left_semi")
    new = first.select("line", F.col("_first.batch_id").alias("batch_id"), _hash(F.col("line")).alias("hash")).join(
        known, "hash", "left_anti").checkpoint()
    _write_records(new, f"{out}/records/run={run}")
    new.select("hash", "batch_id").write.parquet(f"{out}/hashes/run={run}")
    pending.select(F.lit(run).alias("run"), "batch_id").coalesce(1).write.mode("append").parquet(f"{out}/landings")
    return count


def _write_records(records: DataFrame, path: str) -> None:
    """Plain text lines, one file a task."""
    records.select(files.with_kept_mark(F.col("line")).alias("value")).write.option("maxRecordsPerFile", 0).option(
        "lineSep", "\n").text(path)


def cleaned_records(spark: SparkSession, out: str) -> DataFrame:
    """``line, batch_id`` of every record that finished runs have written."""
    schema = "value STRING, run STRING"
    try:
        written = spark.read.schema(schema).option("lineSep", "\n").text(f"{out}/records")
    except AnalysisException as error:
        if not files.is_missing_path(error):
            raise
        written = spark.createDataFrame([], schema)
    given_by = stored_rows(spark, f"{out}/hashes", "hash BINARY, batch_id BIGINT, run STRING").join(
        _finished(spark, out).select("run").distinct(), "run", "left_semi")
    return written.withColumn("hash", _hash(F.col("value"))).join(given_by, ["run", "hash"]).select(
        F.col("value").alias("line"), "batch_id")


def clean_new_landings(spark: SparkSession, data_dir: str, runs: int = 3, out: str | None = None) -> DataFrame:
    """Clean all landings in ``runs`` runs, in the order in which they arrived."""
    out = out or scratch_path(spark, "cleaned")
    lines, batches = tables.log_lines(spark, data_dir), tables.log_batches(spark, data_dir)
    time = F.unix_micros("landed_at")
    for cut in batches.agg(F.percentile_approx(time, [(k + 1) / runs for k in range(runs)], 100_000)).first()[0] or []:
        clean_landings(spark, lines, batches.where(time <= cut), out)
    clean_landings(spark, lines, batches, out)
    return cleaned_records(spark, out)
