"""Traffic analyses over the parsed log.

Every function takes the parsed log (:func:`loglark.operators.parse.parse_records`)
and returns a small result DataFrame. Counts are grouped aggregations with
partial (map-side) aggregation, so a host or path that sends a large share of
all requests is combined inside each task before the shuffle. Results keyed by
day or hour stay bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions import resource_of
from loglark.operators.topk import count_top_k, top_k, top_k_per_group



def _rows(name: str):
    return F.count(F.lit(1)).alias(name)


def _bytes(name: str = "total_bytes"):
    """Sum of sizes as DECIMAL: a few sizes near the largest BIGINT don't overflow it."""
    return F.coalesce(F.sum(F.col("size").cast("decimal(19,0)")), F.lit(0)).cast("decimal(38,0)").alias(name)


def _as_bigint(df: DataFrame, name: str = "total_bytes") -> DataFrame:
    """The finished sum as BIGINT, NULL if it doesn't fit."""
    return df.withColumn(name, F.col(name).try_cast("bigint"))


def dated(parsed: DataFrame) -> DataFrame:
    """Rows whose logged time parsed."""
    return parsed.where(F.col("datetime").isNotNull())


def top_paths(parsed: DataFrame, n: int = 10) -> DataFrame:
    return count_top_k(parsed, "path", "count", n)


def top_hosts(parsed: DataFrame, n: int = 10) -> DataFrame:
    return count_top_k(parsed, "host", "total_requests", n)


def top_resources(parsed: DataFrame, n: int = 10) -> DataFrame:
    return count_top_k(parsed.select(resource_of(F.col("path")).alias("resource")), "resource", "count", n)


def top_404_paths(parsed: DataFrame, n: int = 10) -> DataFrame:
    return count_top_k(parsed.where(F.col("status") == 404), "path", "total_404s", n)


def requests_per_day(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("date").isNotNull()).groupBy("date").agg(_rows("count")).orderBy("date")


def unique_hosts_per_month(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count_distinct("host").alias("unique_hosts"))
        .orderBy("month")
    )


def count_status(parsed: DataFrame, code: int = 404, name: str = "total_404s") -> DataFrame:
    """Exactly one row: the number of rows with the status code (0 if none)."""
    return parsed.agg(F.count(F.when(F.col("status") == code, F.lit(1))).alias(name))


def avg_size_by_status(parsed: DataFrame) -> DataFrame:
    return (
        parsed.groupBy("status")
        .agg(F.avg("size").alias("avg_response_size"))
        .orderBy(F.asc_nulls_first("status"))
    )


def requests_with_status(parsed: DataFrame, code: int = 404) -> DataFrame:
    return parsed.where(F.col("status") == code).select("line_id", "host", "datetime", "request", "path", "size")


def host_history(parsed: DataFrame, host: str) -> DataFrame:
    """Every request of one host in time order (undated rows last)."""
    return (
        parsed.where(F.col("host") == host)
        .select("line_id", "datetime", "request", "status", "size")
        .orderBy(F.asc_nulls_last("datetime"), "line_id")
    )


def bytes_by_host(parsed: DataFrame, n: int = 10) -> DataFrame:
    per_host = parsed.groupBy("host").agg(_rows("requests"), _bytes())
    return _as_bigint(top_k(per_host, "host", "total_bytes", n))


def method_protocol_mix(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("method", "protocol").agg(_rows("requests"))


def size_bucket(size) -> "F.Column":
    """floor(log2(size)) for size >= 1, -1 for size <= 0, NULL for NULL.

    The floating-point logarithm is corrected with exact shifts so sizes next
    to a power of two land in the right bucket.
    """
    def power_of_two(bits):
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)

    guess = F.least(F.floor(F.log2(size)).cast("int"), F.lit(62))
    low = F.when(power_of_two(guess) > size, guess - 1).otherwise(guess)
    exact = F.when((low < 62) & (power_of_two(low + 1) <= size), low + 1).otherwise(low)
    return F.when(size >= 1, exact).when(size <= 0, F.lit(-1))


def size_histogram(parsed: DataFrame) -> DataFrame:
    sums = (
        parsed.select(size_bucket(F.col("size")).alias("bucket"), "size")
        .groupBy("bucket")
        .agg(_rows("requests"), _bytes())
    )
    return _as_bigint(sums)


def hour_of(wall) -> "F.Column":
    return F.hour(wall).cast("int")


def requests_per_hour(parsed: DataFrame) -> DataFrame:
    return dated(parsed).groupBy("date", hour_of(F.col("datetime")).alias("hour")).agg(_rows("requests"))


def status_class(status) -> "F.Column":
    """``2xx`` ... ``5xx``: the first digit of the three-digit status."""
    return F.concat(F.floor(status / 100).cast("int").cast("string"), F.lit("xx"))


def status_class_per_day(parsed: DataFrame) -> DataFrame:
    return dated(parsed).groupBy("date", status_class(F.col("status")).alias("status_class")).agg(_rows("requests"))


def bytes_per_day(parsed: DataFrame) -> DataFrame:
    sums = dated(parsed).groupBy("date").agg(
        _rows("requests"),
        _bytes(),
        F.count(F.when(F.col("size").isNull(), F.lit(1))).alias("null_size_rows"),
    )
    return _as_bigint(sums)


def error_rate_per_host(parsed: DataFrame, min_requests: int = 100) -> DataFrame:
    per_host = parsed.groupBy("host").agg(
        _rows("requests"),
        F.count(F.when(F.col("status") >= 400, F.lit(1))).alias("errors"),
    )
    return per_host.where(F.col("requests") >= min_requests).withColumn(
        "error_rate", F.col("errors") / F.col("requests")
    )


def top_paths_per_day(parsed: DataFrame, n: int = 3) -> DataFrame:
    counts = dated(parsed).groupBy("date", "path").agg(_rows("count"))
    ranked = top_k_per_group(counts, "date", "path", "count", n)
    return ranked.select("date", "rank", "path", "count")


def unique_hosts_per_day(parsed: DataFrame) -> DataFrame:
    return dated(parsed).groupBy("date").agg(F.count_distinct("host").alias("unique_hosts"))


def new_hosts_per_day(parsed: DataFrame) -> DataFrame:
    firsts = dated(parsed).groupBy("host").agg(F.min("date").alias("date"))
    return firsts.groupBy("date").agg(_rows("new_hosts"))


def host_activity(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("host").agg(
        _rows("requests"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.count_distinct("date").alias("active_days"),
    )


def hour_of_day_profile(parsed: DataFrame) -> DataFrame:
    per_hour = dated(parsed).groupBy(hour_of(F.col("datetime")).alias("hour")).agg(_rows("requests"))
    # At most 24 rows: the share's denominator is a window over the result.
    from pyspark.sql import Window

    return per_hour.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy()))


def peak_minute_per_day(parsed: DataFrame) -> DataFrame:
    minute_of_day = hour_of(F.col("datetime")) * 60 + F.minute("datetime")
    per_minute = dated(parsed).groupBy("date", minute_of_day.alias("m")).agg(_rows("requests"))
    # Most requests first, then the earliest minute: maximise (requests, -minute).
    best = per_minute.groupBy("date").agg(F.max(F.struct(F.col("requests"), -F.col("m"))).alias("b"))
    m = -F.col("b.col2")
    return best.select(
        "date",
        F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), (m % 60).cast("int")).alias("minute"),
        F.col("b.requests").alias("requests"),
    )
