"""The warehouse table: access-log rows partitioned by day, bucketed by host.

``processed_logs`` holds one row per raw line with the time replaced by the
day string ``log_date`` (the first 11 characters of the logged time, e.g.
``07/May/2023``). It is partitioned by ``log_date`` and clustered into 8
buckets on ``host``, so a day filter prunes partitions and a host filter or a
per-host aggregation reads one bucket without a shuffle.

Loads replace only the days present in the new rows and keep every other day.
The replacement mode is a *table* option (``partitionOverwriteMode``
``dynamic``): a per-write option is ignored by ``insertInto``, which would then
delete every other day. :func:`load_processed_table` refuses a table that lacks
the option.

Two storage formats are supported: Parquet (the default) and tab-delimited
text. In text, ``\\N`` marks NULL; a backslash, line feed or carriage return of a
value is stored as an escape, which :func:`warehouse_table` turns back, so all
values read back unchanged.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.operators.parse import WAREHOUSE_COLUMNS

NUM_BUCKETS = 8
#: Shuffled bytes that a writing task takes. It sorts its rows by day and bucket,
#: in which they need about eight times as much memory.
WRITE_BYTES = 16 << 20
#: Rows of the table for which :func:`small_tasks` adds a shuffle partition.
TASK_ROWS = 200_000

_SCHEMA_SQL = (
    "host STRING, identity STRING, `user` STRING, request STRING, "
    "status INT, size BIGINT, log_date STRING"
)

# Options of the tab-delimited storage: tab separator, every value quoted
# (RFC 4180, quotes doubled), no trimming, \N for NULL. Quoting every value
# keeps a leading byte-order mark of a file's first value, which a reader
# would otherwise take for the file's own mark.
TEXT_TABLE_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Characters of values and how text storage writes them. Every backslash that
# is stored begins one of these, or the NULL marker.
_TEXT_ESCAPES = (("\\", "\\b"), ("\r", "\\r"), ("\n", "\\n"))
_TEXT_COLUMNS = ("host", "identity", "user", "request")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_processed_table(spark: SparkSession, name: str, location: str, storage: str = "parquet",
                           buckets: int = NUM_BUCKETS) -> None:
    """Create the warehouse table if it does not exist (``storage`` is
    ``parquet`` or ``text``)."""
    options = {"partitionOverwriteMode": "dynamic"}
    if storage == "text":
        options.update(TEXT_TABLE_OPTIONS)
        provider = "csv"
    elif storage == "parquet":
        provider = "parquet"
    else:
        raise ValueError(f"unknown storage {storage!r}")
    opts = ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in options.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_SCHEMA_SQL}) USING {provider} "
        f"OPTIONS ({opts}) PARTITIONED BY (log_date) "
        f"CLUSTERED BY (host) INTO {buckets} BUCKETS LOCATION {_sql_string(location)}"
    )


def _storage(spark: SparkSession, name: str) -> dict[str, str]:
    """``Provider`` and ``Storage Properties`` of a table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name").isin("Provider", "Storage Properties"))
    return {r["col_name"]: r["data_type"] or "" for r in rows.collect()}


def _replaced(df: DataFrame, pairs) -> DataFrame:
    for column in _TEXT_COLUMNS:
        value = F.col(column)
        for old, new in pairs:
            value = F.replace(value, F.lit(old), F.lit(new))
        df = df.withColumn(column, value)
    return df


def load_processed_table(spark: SparkSession, name: str, rows: DataFrame, buckets: int = NUM_BUCKETS,
                         files_per_bucket: int | None = None) -> None:
    """Replace the days present in ``rows`` with ``rows``; keep all other days.

    ``rows`` has the warehouse columns. An empty ``log_date`` is stored as
    NULL, which is how a partition value reads back. The write is rebalanced
    on (day, bucket): each day and bucket normally becomes one file, and
    adaptive execution splits an oversized day-bucket (a hot host on a busy
    day) across several tasks. Rows without host and day, which lines that are no
    record leave, all belong to one bucket of one day and shrink to nothing when
    shuffled, so they are never split by size; they are dealt out in as many parts
    as tasks read them instead. With ``files_per_bucket`` a day's bucket is never
    split into more files than that.
    """
    storage = _storage(spark, name)
    if "partitionOverwriteMode=dynamic" not in storage.get("Storage Properties", ""):
        raise ValueError(f"table {name} does not replace days dynamically; refusing to overwrite it")
    shaped = rows.select(
        *[F.col(c) for c in WAREHOUSE_COLUMNS if c != "log_date"],
        stored_day(F.col("log_date")).alias("log_date"),
    )
    if storage.get("Provider") == "csv":
        shaped = _replaced(shaped, _TEXT_ESCAPES)
    keyed = shaped.withColumn("_bucket", F.pmod(F.hash("host"), F.lit(buckets)))
    if files_per_bucket:
        dealt = keyed.repartition("log_date", "_bucket", F.pmod(F.xxhash64(*WAREHOUSE_COLUMNS), F.lit(files_per_bucket)))
    else:
        # Dealt by the task that reads them: if it runs again, they go the same way.
        part = F.when(F.col("log_date").isNull() & F.col("host").isNull(), F.spark_partition_id())
        dealt = keyed.withColumn("_part", F.coalesce(part, F.lit(-1))).hint("rebalance", "log_date", "_bucket", "_part")
    with _at_most(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", WRITE_BYTES):
        dealt.drop("_bucket", "_part").write.insertInto(name, overwrite=True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _at_most(spark: SparkSession, name: str, size: int):
    given = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    return _setting(spark, name, str(min(given, size)))


@contextmanager
def small_tasks(spark: SparkSession, rows: int):
    """For jobs that group whole rows of the table: tasks read and group a bounded
    part of them, however many ``rows`` there are. Bucketed reads, which leave a
    task an eighth of the table, are off."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS)
    with (_setting(spark, "spark.sql.sources.bucketing.enabled", "false"),
          _setting(spark, "spark.sql.shuffle.partitions", str(partitions)),
          _at_most(spark, "spark.sql.files.maxPartitionBytes", WRITE_BYTES),
          _at_most(spark, "spark.sql.files.openCostInBytes", WRITE_BYTES // 32),
          _at_most(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", WRITE_BYTES)):
        yield


def unsorted_writes(spark: SparkSession):
    """Writes of a single day keep a file open per bucket, instead of sorting each
    task's rows by bucket in memory."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(NUM_BUCKETS))


def stored_day(log_date):
    """``log_date`` as the table holds it: an empty one is NULL."""
    return F.nullif(log_date, F.lit(""))


def clear_day(spark: SparkSession, name: str, log_date: str | None) -> None:
    """Leave the table without rows of one day."""
    day = "NULL" if log_date is None else _sql_string(log_date)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (log_date = {day}) "
              "SELECT '', '', '', '', 0, 0L WHERE false")


def warehouse_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows, whatever its storage."""
    table = spark.table(name)
    if _storage(spark, name).get("Provider") == "csv":
        return _replaced(table, [(new, old) for old, new in reversed(_TEXT_ESCAPES)])
    return table
