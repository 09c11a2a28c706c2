"""The six classic analyses over the warehouse table, plus its row count.

These read the stored table, where every raw line is a row: lines that are not
a whole record are all-NULL rows and count, and NULL forms its own group.
``log_date`` strings compare exactly (``01/may/2024`` and ``01/May/2024`` are
different days) and sort as strings with NULL first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions import request_path, request_tokens
from loglark.operators.parse import WAREHOUSE_COLUMNS
from loglark.operators.topk import count_top_k



def top_requests(table: DataFrame, n: int = 10) -> DataFrame:
    return count_top_k(table, "request", "total_requests", n)


def top_paths_processed(table: DataFrame, n: int = 10) -> DataFrame:
    """Most frequent paths, the path being the request's second token (or the
    whole request when it has fewer tokens)."""
    paths = table.select(request_path(request_tokens(F.col("request")), F.col("request")).alias("path"))
    return count_top_k(paths, "path", "count", n)


def requests_per_log_date(table: DataFrame) -> DataFrame:
    return (
        table.groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("daily_requests"))
        .orderBy(F.asc_nulls_first("log_date"))
    )


def unique_hosts_per_month_name(table: DataFrame) -> DataFrame:
    """Distinct hosts per three-letter month of ``log_date``; years merge."""
    return (
        table.groupBy(F.substring("log_date", 4, 3).alias("month"))
        .agg(F.count_distinct("host").alias("unique_users"))
        .orderBy(F.asc_nulls_first("month"))
    )


def count_404s_processed(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.when(F.col("status") == 404, F.lit(1))).alias("total_404s"))


def top_hosts_processed(table: DataFrame, n: int = 10) -> DataFrame:
    return count_top_k(table, "host", "total_requests", n)


def avg_size_by_status_processed(table: DataFrame) -> DataFrame:
    return (
        table.groupBy("status")
        .agg(F.avg("size").alias("avg_response_size"))
        .orderBy(F.asc_nulls_first("status"))
    )


def total_rows(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("total_rows"))


def reconcile_days(table: DataFrame, logged: DataFrame) -> DataFrame:
    """Per day, how many rows of the warehouse table and of the log have no equal
    on the other side. Equal rows are counted before they are compared, so each
    matches at most one other; NULL equals NULL."""
    columns = [F.col(c) for c in WAREHOUSE_COLUMNS]
    sides = table.select(*columns, F.lit(1).alias("_w"), F.lit(0).alias("_l")).unionAll(
        logged.select(*columns, F.lit(0).alias("_w"), F.lit(1).alias("_l")))
    rows = sides.groupBy(*WAREHOUSE_COLUMNS).agg(F.sum("_w").alias("_w"), F.sum("_l").alias("_l"))
    surplus = F.col("_l") - F.col("_w")
    return rows.groupBy("log_date").agg(
        F.sum("_w").alias("warehouse_rows"),
        F.sum("_l").alias("log_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("extra_rows"),
    )


def slow_day_partitions(table: DataFrame) -> DataFrame:
    """Rows, data files and stored bytes per day: many small files slow a day down."""
    files = table.groupBy("log_date", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")).agg(
        F.count(F.lit(1)).alias("_rows"))
    return files.groupBy("log_date").agg(
        F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("_size").alias("bytes"))
