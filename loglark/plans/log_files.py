"""Analysing plain log files, without landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglark.operators import analyses
from loglark.operators.parse import parse_records
from loglark.sources import files
from loglark.sources.scratch import checkpoint_root


def parse_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The parsed log of a file, or of all files below a directory."""
    return parse_records(files.read_log_files(spark, path))


def analyse_log_files(spark: SparkSession, path: str, out_dir: str, n: int = 20) -> tuple[DataFrame, int]:
    """Run the six classic analyses over log files and write each result as CSV
    with a header, ``<out_dir>/<analysis>``; the top lists have ``n`` rows.

    Returns ``analysis, position, item, value`` of all results, and the number
    of parsed lines. The files are parsed once."""
    checkpoint_root(spark)
    parsed = parse_log_files(spark, path).select("host", "path", "date", "month", "datetime", "status", "size").checkpoint()
    results = {
        "top_paths": (analyses.top_paths(parsed, n), [F.desc("count"), F.asc_nulls_last("path")]),
        "requests_per_day": (analyses.requests_per_day(parsed), ["date"]),
        "unique_hosts_per_month": (analyses.unique_hosts_per_month(parsed), ["month"]),
        "count_404s": (analyses.count_status(parsed, 404, "total_404s"), ["total_404s"]),
        "top_hosts": (analyses.top_hosts(parsed, n), [F.desc("total_requests"), F.asc_nulls_last("host")]),
        "avg_size_by_status": (analyses.avg_size_by_status(parsed), ["status"]),
    }
    together = None
    for name, (result, order) in results.items():
        files.export_csv(result.orderBy(*order), f"{out_dir}/{name}")
        item = F.lit(None) if name == "count_404s" else F.col(result.columns[0])
        # At most a row per day or status, or n: a window over a small result.
        rows = result.select(
            F.lit(name).alias("analysis"), F.row_number().over(Window.orderBy(*order)).alias("position"),
            item.cast("string").alias("item"), F.col(result.columns[-1]).cast("double").alias("value"))
        together = rows if together is None else together.union(rows)
    return together, parsed.count()
