"""Keeping a lasting warehouse table fast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.operators.warehouse_analyses import slow_day_partitions
from loglark.plans.cleaning import stored_rows
from loglark.plans.loads import few_days
from loglark.sources import warehouse
from loglark.sources.scratch import checkpoint_root


def _on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    return rows.join(days, rows["log_date"].eqNullSafe(days["log_date"]), "left_semi")


def _replace_days(spark: SparkSession, table: str, journal: str, run: str, files_per_bucket: int) -> None:
    """Put a run's copied rows in place of their days, then note that it is done."""
    rows = spark.read.parquet(f"{journal}/rows/{run}")
    warehouse.load_processed_table(spark, table, rows.where("log_date IS NOT NULL"), files_per_bucket=files_per_bucket)
    # The undated rows may be a large share of the table, in one file's task.
    with warehouse.unsorted_writes(spark):
        warehouse.load_processed_table(spark, table, rows.where("log_date IS NULL"), files_per_bucket=files_per_bucket)
    spark.createDataFrame([(run,)], "run STRING").write.mode("append").parquet(f"{journal}/finished")


def compact_days(spark: SparkSession, table: str, journal: str, max_files: int = warehouse.NUM_BUCKETS) -> DataFrame:
    """Rewrite the days whose rows lie in more than ``max_files`` data files, so
    that each has at most so many; all other days keep their files.

    Returns ``log_date, row_count, files_before, files_after, rewritten`` per day.
    The rows of these days are first copied to the folder ``journal``, then
    written over their days. If the job is stopped in between, the next run with
    the same journal completes the replacement from the copy, so no row is lost;
    until then nothing else should write these days."""
    if max_files < warehouse.NUM_BUCKETS:
        raise ValueError(f"a day needs up to {warehouse.NUM_BUCKETS} files, one per bucket")
    checkpoint_root(spark)
    per_bucket = max_files // warehouse.NUM_BUCKETS
    copied = stored_rows(spark, f"{journal}/copied", "run STRING")
    for row in copied.join(stored_rows(spark, f"{journal}/finished", "run STRING"), "run", "left_anti").collect():
        _replace_days(spark, table, journal, row["run"], per_bucket)
    before = slow_day_partitions(spark.table(table)).checkpoint()
    crowded = before.where(F.col("files") > max_files).select("log_date")
    if not crowded.isEmpty():
        run = uuid.uuid4().hex
        _on_days(spark.table(table), few_days(crowded)).write.parquet(f"{journal}/rows/{run}")
        spark.createDataFrame([(run,)], "run STRING").write.mode("append").parquet(f"{journal}/copied")
        _replace_days(spark, table, journal, run, per_bucket)
    after = slow_day_partitions(spark.table(table)).select(F.col("log_date").alias("_day"), F.col("files").alias("files_after"))
    return before.join(after, before["log_date"].eqNullSafe(after["_day"])).select(
        "log_date", "row_count", F.col("files").alias("files_before"), "files_after", (F.col("files") > max_files).alias("rewritten"))
