"""Different hosts of any period, from one small stored summary per day.

A day's summary is a HyperLogLog sketch of its hosts: at most 16 KB, however many
hosts there are. Summaries of several days merge into that of their union, in
which a host counts once, so periods never need the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.operators.approx import HLL_LG_K


def store_host_summaries(parsed: DataFrame, path: str) -> None:
    """Write the summary of every day that ``parsed`` holds, in place of earlier
    ones of these days. Other days' summaries stay as they are."""
    days = parsed.where("date IS NOT NULL").groupBy("date").agg(F.hll_sketch_agg("host", HLL_LG_K).alias("hosts"))
    days.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def host_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``hosts, date`` of the stored days."""
    return spark.read.schema("hosts BINARY, date STRING").parquet(path)


def hosts_between(summaries: DataFrame, first: str, last: str) -> int:
    """The number of different hosts from one date to another, both included."""
    period = summaries.where(F.col("date").between(first, last))
    return period.agg(F.hll_sketch_estimate(F.hll_union_agg("hosts"))).first()[0] or 0


def active_hosts(summaries: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """``date`` and, for each period, ``hosts_<days>d``: the different hosts of
    the days that end with the date. Each day is added to the periods that it
    belongs to, so days are grouped by date and never gathered in one task."""
    spread = summaries.withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_back") < days, F.col("hosts")))).cast("bigint").alias(f"hosts_{days}d")
              for days in periods]
    ending = F.date_add(F.col("date").cast("date"), F.col("_back")).cast("string")
    return spread.groupBy(ending.alias("date")).agg(F.min("_back").alias("_latest"), *counts).where("_latest = 0").drop("_latest")
