"""Moving an older warehouse table, kept as unquoted text, into the present one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.sources import files, warehouse
from loglark.sources.scratch import checkpoint_root

NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def read_unquoted_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of tab-delimited files in folders ``log_date=<day>``.

    Values were written as they are, so a request may hold tabs: the first three
    fields and the last two are the other columns, and all between is the request.
    ``\\N`` is NULL and an empty text stays. A line with fewer than six fields can't
    be told apart; it becomes a row with the whole line as its request. Files whose
    names begin with ``_`` or ``.`` are markers, not data."""
    lines = files.read_placed_lines(spark, path, keep_mark=True).where(~F.substring_index("file", "/", -1).rlike("^[_.]"))
    day = F.replace(F.regexp_extract("file", "(?:^|/)log_date=([^/]*)/", 1), F.lit("+"), F.lit("%2B"))
    parts = lines.select("text", F.url_decode(day).alias("day"), F.split("text", "\t", -1).alias("f"))
    whole = F.size("f") >= 6
    request = F.when(whole, F.array_join(F.slice("f", 4, F.greatest(F.size("f") - 5, F.lit(0))), "\t")).otherwise(F.col("text"))

    def value(place: int):
        return F.when(whole, F.nullif(F.try_element_at("f", F.lit(place)), F.lit("\\N")))

    return parts.select(
        value(1).alias("host"), value(2).alias("identity"), value(3).alias("user"), F.nullif(request, F.lit("\\N")).alias("request"),
        value(-2).try_cast("int").alias("status"), value(-1).try_cast("bigint").alias("size"),
        F.nullif("day", F.lit(NO_DAY)).alias("log_date"))


def migrate_text_table(spark: SparkSession, path: str, table: str, location: str) -> DataFrame:
    """Load the unquoted text table at ``path`` into the new warehouse table ``table``.

    Returns ``log_date, old_rows, new_rows`` per day; days that differ are an error."""
    checkpoint_root(spark)
    rows = read_unquoted_table(spark, path)
    warehouse.create_processed_table(spark, table, location)
    warehouse.load_processed_table(spark, table, rows)
    old = rows.select(warehouse.stored_day(F.col("log_date")).alias("log_date"), F.lit(1).alias("old"), F.lit(0).alias("new"))
    new = spark.table(table).select("log_date", F.lit(0), F.lit(1))
    report = old.union(new).groupBy("log_date").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows")).checkpoint()
    differing = report.where("old_rows <> new_rows").count()
    if differing:
        raise RuntimeError(f"{differing} days of {table} have other row counts than {path}")
    return report
