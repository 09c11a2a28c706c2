"""Jobs over raw lines, landings, the warehouse table and file outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.operators import analyses, quality, warehouse_analyses
from loglark.operators.clean import clean_records
from loglark.operators.parse import log_date_of, raw_records, unparsed_lines, warehouse_rows
from loglark.plans.inputs import parsed, texts
from loglark.sources import files, landings, tables, warehouse
from loglark.sources.scratch import checkpoint_root, scratch_path, unique_name


def decode_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line (all landings) decoded to text."""
    return landings.decode_lines(tables.log_lines(spark, data_dir))


def effective_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings.effective_landings(tables.log_lines(spark, data_dir), tables.log_batches(spark, data_dir))


def raw_logs_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-column raw table; lines that are not a whole record are all-NULL.
    Also registered as the temporary view ``raw_logs``."""
    raw = raw_records(texts(spark, data_dir))
    raw.createOrReplaceTempView("raw_logs")
    return raw


def processed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_rows(raw_records(texts(spark, data_dir)))


def quarantine_unparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines the parser cannot read to a side table and return it."""
    side = unparsed_lines(texts(spark, data_dir))
    path = scratch_path(spark, "quarantine")
    side.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parse_quality_per_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    all_texts = landings.decode_lines(tables.log_lines(spark, data_dir))
    return quality.parse_quality_per_landing(all_texts, tables.log_batches(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_lines(texts(spark, data_dir))


def clean_access_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the distinct cleaned records as sorted TSV lines to a new folder
    and return the lines read back."""
    out = out or scratch_path(spark, "clean")
    files.write_lines(clean_records(texts(spark, data_dir)), out)
    return files.read_lines(spark, out, "line")


def new_warehouse(spark: SparkSession, data_dir: str, storage: str = "parquet", name: str | None = None) -> str:
    """A warehouse table in the scratch folder that holds the data folder's
    earlier warehouse state (``processed_logs``). Returns its name."""
    name = name or unique_name("processed_logs")
    warehouse.create_processed_table(spark, name, scratch_path(spark, "warehouse"), storage)
    warehouse.load_processed_table(spark, name, tables.processed_logs(spark, data_dir))
    return name


def current_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_rows(raw_records(texts(spark, data_dir))).drop("line_id")


def rows_of_other_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` whose ``log_date`` isn't in ``days``; NULL is a day."""
    day = warehouse.stored_day(rows["log_date"])
    return rows.join(days, day.eqNullSafe(days["log_date"]), "left_anti")


def load_warehouse(spark: SparkSession, data_dir: str, storage: str = "parquet", name: str | None = None) -> str:
    """Load every current raw line into the warehouse table ``name``, replacing
    the days they hold and keeping the others.

    An existing table is loaded in place. A new one also gets the days of the
    earlier warehouse state that the lines lack, in the same write."""
    rows = current_warehouse_rows(spark, data_dir)
    if not (name and spark.catalog.tableExists(name)):
        name = name or unique_name("processed_logs")
        warehouse.create_processed_table(spark, name, scratch_path(spark, "warehouse"), storage)
        days = rows.select(warehouse.stored_day(rows["log_date"]).alias("log_date")).distinct()
        earlier = tables.processed_logs(spark, data_dir).select(*rows.columns)
        rows = rows.unionByName(rows_of_other_days(earlier, days))
    warehouse.load_processed_table(spark, name, rows)
    return name


def load_processed_logs(spark: SparkSession, data_dir: str, storage: str = "parquet", name: str | None = None) -> DataFrame:
    """The warehouse table after loading the current raw lines. With a ``name``
    the table lasts, and later loads add to it."""
    return warehouse.warehouse_table(spark, load_warehouse(spark, data_dir, storage, name))


def load_processed_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_processed_logs(spark, data_dir, storage="text")


def _input_state(spark: SparkSession, data_dir: str) -> str:
    """A fingerprint of the data folder's input files, in subfolders too: their
    paths, sizes and times of change. The files are listed, not read."""
    paths = [tables.table_path(data_dir, name) for name in (tables.LOG_LINES, tables.LOG_BATCHES, tables.PROCESSED_LOGS)]
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = listed.agg(F.count(F.lit(1)), F.sum(file)).first()
    return hashlib.sha1(f"{data_dir}|{state}".encode()).hexdigest()[:16]


def shared_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table loaded from the data folder, loaded once per session
    and input state and then shared by every analysis (load once, query often)."""
    name = f"processed_logs_{_input_state(spark, data_dir)}"
    if not spark.catalog.tableExists(name):
        staging = load_warehouse(spark, data_dir)
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    return spark.table(name)


def top_requests(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return warehouse_analyses.top_requests(shared_warehouse(spark, data_dir), n)


def top_paths_processed(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return warehouse_analyses.top_paths_processed(shared_warehouse(spark, data_dir), n)


def requests_per_log_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_analyses.requests_per_log_date(shared_warehouse(spark, data_dir))


def unique_hosts_per_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_analyses.unique_hosts_per_month_name(shared_warehouse(spark, data_dir))


def count_404s_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_analyses.count_404s_processed(shared_warehouse(spark, data_dir))


def top_hosts_processed(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return warehouse_analyses.top_hosts_processed(shared_warehouse(spark, data_dir), n)


def avg_size_by_status_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_analyses.avg_size_by_status_processed(shared_warehouse(spark, data_dir))


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_analyses.total_rows(shared_warehouse(spark, data_dir))


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requests of the log the warehouse table lacks, and which it holds
    beyond the log, per day."""
    logged = parsed(spark, data_dir).withColumn("log_date", log_date_of(F.col("time")))
    table = shared_warehouse(spark, data_dir)
    checkpoint_root(spark)
    with warehouse.small_tasks(spark, table.count()):
        return warehouse_analyses.reconcile_days(table, logged).checkpoint()


def slow_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_analyses.slow_day_partitions(shared_warehouse(spark, data_dir))


def export_top_hosts_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the parsed log's top hosts as one CSV file and read it back."""
    out = out or scratch_path(spark, "export")
    result = analyses.top_hosts(parsed(spark, data_dir))
    files.export_csv(result, out)
    return files.read_csv_export(spark, out, "host STRING, total_requests BIGINT")
