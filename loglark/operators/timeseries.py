"""Daily traffic series: rolling totals, anomalies, roll-ups and forecasts.

Daily counts are a grouped aggregate of the parsed log, so everything after the
first step works on one row per day, a size fixed by the calendar. Trailing
windows are computed by fanning each day's count out to the days it
contributes to and aggregating again (no global, single-task window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglark.sources.scratch import checkpoint_root


def daily_counts(parsed: DataFrame) -> DataFrame:
    """``date, requests`` for every day with rows (rows with NULL date left out)."""
    return parsed.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("requests"))


def stored_daily_counts(parsed: DataFrame) -> DataFrame:
    """The same, stored: a series with all its days reads them several times, and
    would otherwise parse the log each time."""
    checkpoint_root(parsed.sparkSession)
    return daily_counts(parsed).checkpoint()


def calendar(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last day of ``daily`` (``day`` DATE)."""
    bounds = daily.agg(F.min(F.to_date("date")).alias("lo"), F.max(F.to_date("date")).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def rolling_7day_requests(parsed: DataFrame) -> DataFrame:
    """Requests per day and the total of that day and the six days before it."""
    daily = daily_counts(parsed)
    spread = daily.select(
        F.to_date("date").alias("d"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"), "requests"
    ).select(F.date_add("d", F.col("k")).alias("day"), "requests")
    trailing = spread.groupBy("day").agg(F.sum("requests").alias("requests_7d"))
    return (
        daily.join(trailing, F.to_date(daily["date"]) == trailing["day"], "left")
        .select("date", "requests", F.col("requests_7d").cast("bigint").alias("requests_7d"))
    )


def anomalous_days(parsed: DataFrame, window_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose count departs from the mean of the previous ``window_days``
    days by more than ``threshold`` population standard deviations.

    Days between the first and the last logged day without rows count 0.
    The comparison is done exactly in integers: with s and ss the sum and sum
    of squares of the previous counts and w the window, the day is anomalous
    when (w*r - s)^2 > threshold^2 * (w*ss - s^2) and the variance is positive.
    """
    daily = stored_daily_counts(parsed)
    days = calendar(daily)
    series = days.join(daily, days["day"] == F.to_date(daily["date"]), "left").select(
        "day", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )
    exact = F.col("prev").cast("decimal(19,0)")  # squares of daily counts can exceed BIGINT
    spread = series.select(
        "day", F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("k"), F.col("requests").alias("prev")
    ).select(F.date_add("day", F.col("k")).alias("day"), "prev")
    baseline = spread.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact).cast("decimal(19,0)").alias("s"),
        F.sum(exact * exact).cast("decimal(37,0)").alias("ss"),
    )
    w = F.lit(window_days).cast("decimal(1,0)" if window_days < 10 else "decimal(4,0)")
    joined = series.join(baseline.where(F.col("n") == w), "day")
    spread_num = F.col("ss") * w - F.col("s") * F.col("s")
    dev = F.col("requests").cast("decimal(17,0)") * w - F.col("s").cast("decimal(18,0)")
    flagged = joined.where((spread_num > 0) & (dev * dev > F.lit(threshold * threshold) * spread_num))
    return flagged.select(
        F.col("day").cast("string").alias("date"),
        "requests",
        (F.col("s").cast("double") / window_days).alias("baseline_mean"),
        F.sqrt(spread_num.cast("double") / (window_days * window_days)).alias("baseline_sd"),
    )


def traffic_rollup(parsed: DataFrame) -> DataFrame:
    """Requests by year, month and day, with month, year and grand subtotals.

    Days are aggregated first; the roll-up then expands only one row per day.
    """
    daily = daily_counts(parsed).select(
        F.substring("date", 1, 4).alias("year"),
        F.substring("date", 1, 7).alias("month"),
        "date",
        "requests",
    )
    return daily.rollup("year", "month", "date").agg(F.sum("requests").cast("bigint").alias("requests"))


def host_retention(parsed: DataFrame) -> DataFrame:
    """Hosts by the month they first appeared (``cohort``): how many of them
    have requests some months later. A host's months are a set of calendar size."""
    months = parsed.where(F.col("month").isNotNull()).groupBy("host").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_hosts"))

    def number(month: str):
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")

    # The result has one row per pair of months, so this window is small.
    everyone = F.max("active_hosts").over(Window.partitionBy("cohort"))
    return counts.select("cohort", (number("month") - number("cohort")).alias("months_later"), "active_hosts",
                         (F.col("active_hosts") / everyone).alias("share"))


def traffic_forecast(parsed: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast requests for the ``horizon_days`` days after the last logged day.

    Model: log(1 + requests) = trend in time + day-of-week effect, fitted by
    Spark ML least squares over the daily series (missing days count 0).
    Returns ``date, forecast_requests, lower, upper`` (an 80% band from the
    residual spread).
    """
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    daily = stored_daily_counts(parsed)
    days = calendar(daily)
    # Model fitting reads the series several times; it has one row per day.
    series = days.join(daily, days["day"] == F.to_date(daily["date"]), "left").select(
        "day", F.coalesce("requests", F.lit(0)).alias("requests")
    ).checkpoint()
    # Two scalars (the first and last day) are all the driver needs.
    bounds = series.agg(F.min("day").alias("d0"), F.max("day").alias("d1")).first()
    if bounds is None or bounds["d0"] is None:
        return parsed.sparkSession.createDataFrame(
            [], "date STRING, forecast_requests DOUBLE, lower DOUBLE, upper DOUBLE"
        )
    d0, d1 = F.lit(bounds["d0"]), F.lit(bounds["d1"])

    def featurise(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.datediff("day", d0).cast("double").alias("t"),
            (F.dayofweek("day") - 1).cast("double").alias("dow"),
        )

    train = featurise(series).withColumn("y", F.log1p("requests"))
    encoder = OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True).fit(train)
    assembler = VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features")
    prepared = assembler.transform(encoder.transform(train))
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0).fit(prepared)
    resid_sd = float(model.summary.rootMeanSquaredError)

    future_days = series.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(d1, F.col("id").cast("int")).alias("day")
    )
    future = assembler.transform(encoder.transform(featurise(future_days)))
    scored = model.transform(future)
    z = 1.2816  # two-sided 80% normal quantile
    return scored.select(
        F.col("day").cast("string").alias("date"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_requests"),
        F.greatest(F.expm1(F.col("prediction") - z * resid_sd), F.lit(0.0)).alias("lower"),
        F.greatest(F.expm1(F.col("prediction") + z * resid_sd), F.lit(0.0)).alias("upper"),
    )
