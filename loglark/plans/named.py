"""Running SQL text or one of the six classic analyses against the log tables.

The analyses read the view ``processed_logs`` (the warehouse table);
``parsed_logs`` (the parsed log) and ``raw_logs`` (the raw table) are
registered too, so any SQL text over the three views can run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglark.operators import warehouse_analyses
from loglark.operators.parse import parsed_log, raw_records
from loglark.plans.inputs import texts
from loglark.plans.table_jobs import shared_warehouse
from loglark.sources import files
from loglark.sources.scratch import scratch_path

# The six classic analyses of the warehouse table, by name.
NAMED_ANALYSES = {
    "top_urls": warehouse_analyses.top_paths_processed,
    "requests_per_day": warehouse_analyses.requests_per_log_date,
    "unique_users_per_month": warehouse_analyses.unique_hosts_per_month_name,
    "count_404s": warehouse_analyses.count_404s_processed,
    "top_hosts": warehouse_analyses.top_hosts_processed,
    "avg_size_by_status": warehouse_analyses.avg_size_by_status_processed,
}


def register_log_views(spark: SparkSession, data_dir: str) -> None:
    """Register ``processed_logs``, ``parsed_logs`` and ``raw_logs``."""
    shared_warehouse(spark, data_dir).createOrReplaceTempView("processed_logs")
    current = texts(spark, data_dir)
    parsed_log(current).createOrReplaceTempView("parsed_logs")
    raw_records(current).createOrReplaceTempView("raw_logs")


def run_analysis(spark: SparkSession, query: str) -> DataFrame:
    """Run a named analysis, or ``query`` itself as SQL text."""
    if query in NAMED_ANALYSES:
        return NAMED_ANALYSES[query](spark.table("processed_logs"))
    return spark.sql(query)


def run_named_analysis(spark: SparkSession, data_dir: str, query: str = "top_hosts") -> DataFrame:
    register_log_views(spark, data_dir)
    return run_analysis(spark, query)


def export_analysis(spark: SparkSession, query: str, path: str) -> DataFrame:
    """Write the result of a named analysis, or of SQL text, as one CSV file with
    a header into the new folder ``path``. Returns the rows as they read back."""
    result = run_analysis(spark, query)
    files.export_csv(result, path)
    return files.read_csv_export(spark, path, result.schema)


TOP_REQUESTS_QUERY = """SELECT request, count(*) AS total_requests FROM processed_logs
GROUP BY request ORDER BY total_requests DESC, request ASC NULLS LAST LIMIT 10"""

#: What a full export holds: the six classic analyses and one given as SQL text.
EXPORTED = {
    "top_paths_processed": "top_urls",
    "requests_per_log_date": "requests_per_day",
    "unique_hosts_per_month_name": "unique_users_per_month",
    "count_404s_processed": "count_404s",
    "top_hosts_processed": "top_hosts",
    "avg_size_by_status_processed": "avg_size_by_status",
    "top_requests": TOP_REQUESTS_QUERY,
}


def export_warehouse_analyses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the analyses of the warehouse table, each as ``<out_dir>/<name>``,
    and return ``analysis, position, item, value`` of all exported rows."""
    out_dir = out_dir or scratch_path(spark, "warehouse-analyses")
    register_log_views(spark, data_dir)
    together = None
    for name, query in EXPORTED.items():
        exported = export_analysis(spark, query, f"{out_dir}/{name}").withColumn("_line", F.monotonically_increasing_id())
        first, last = exported.columns[0], exported.columns[-2]
        # At most a row per day, month or status, or a top list: a window over a small result.
        rows = exported.select(
            F.lit(name).alias("analysis"), F.row_number().over(Window.orderBy("_line")).alias("position"),
            (F.col(first) if first != last else F.lit(None)).cast("string").alias("item"), F.col(last).cast("double").alias("value"))
        together = rows if together is None else together.union(rows)
    return together
