"""Reading the landing tables.

A data folder holds one Parquet dataset per table:

- ``log_lines``: one row per line of a landed log file (``line`` is the raw
  bytes without the line feed).
- ``log_batches``: one row per landing of a file; a file name landed again
  replaces the earlier landing.
- ``processed_logs``: the warehouse table's earlier state, partitioned by day.
- ``host_labels``: analyst verdicts (``automated`` / ``human``) on hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
LOG_BATCHES = "log_batches"
PROCESSED_LOGS = "processed_logs"
HOST_LABELS = "host_labels"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, read lazily so Spark can prune and push down."""
    return spark.read.parquet(table_path(data_dir, name))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES)


def log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_BATCHES)


def processed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROCESSED_LOGS)


def host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOST_LABELS)
