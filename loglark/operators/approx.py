"""Bounded-memory estimates: distinct hosts, heavy-hitter paths, size quantiles.

All three are mergeable aggregates computed with partial aggregation, so each
task summarises its rows in fixed memory and only the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^14 registers: relative standard error about 0.8%, and
# exact counting while a day has few distinct hosts.
HLL_LG_K = 14
# Greenwald-Khanna accuracy for quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

TRACKED_PATHS = 10_000


def approx_unique_hosts_per_day(parsed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct hosts per day from an HLL sketch per day."""
    sketches = (
        parsed.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.hll_sketch_agg("host", lg_k).alias("sketch"))
    )
    return sketches.select("date", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_unique_hosts"))


def approx_top_paths(parsed: DataFrame, support: float = 0.01) -> DataFrame:
    """Paths holding at least ``support`` of all parsed rows, with estimated counts.

    A frequent-items sketch follows ``TRACKED_PATHS`` paths at a time, however
    many there are; its counts are off by less than a thousandth of all rows. The
    cut at three quarters of the support therefore reports every path at or above
    the support and none below half of it.
    """
    least = 0.75 * support
    top = F.expr(f"approx_top_k(path, {int(1 / least) + 1}, {TRACKED_PATHS})")
    found = parsed.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).select("rows", F.inline("top"))
    return found.where(F.col("count") >= least * F.col("rows")).select(F.col("item").alias("path"), F.col("count").alias("approx_count"))


def approx_size_quantiles(parsed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of size per status."""
    qs = (
        parsed.where(F.col("size").isNotNull())
        .groupBy("status")
        .agg(F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"))
    )
    return qs.select(
        "status",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
