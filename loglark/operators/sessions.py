"""Sessions, clickstream edges and late lines, without hot-key partitions.

A session is a run of one host's requests (ordered by UTC instant, then
line_id) with no gap above 30 minutes. The obvious plan, a window partitioned
by host, puts all rows of a host in one task; a proxy or crawler that sends a
third of all traffic would make that task hold a third of the data.

Instead rows are windowed per (host, time bucket), which bounds a partition by
a host's request rate times the bucket length. The only information that has
to cross a bucket boundary (the last instant and path of the previous non-empty
bucket, and how many sessions started before) is carried by a per-bucket
summary with one row per (host, bucket); that summary is windowed per host, and
its size per host is bounded by the time span divided by the bucket length.

Late lines use the same idea per landing: lines are windowed per
(landing, chunk of line numbers) and the running maximum of earlier chunks
comes from a per-chunk summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglark.functions import to_instant
from loglark.sources.scratch import checkpoint_root

SESSION_GAP_SECONDS = 1800
BUCKET_SECONDS = 900
LINE_CHUNK = 100_000

def epoch_seconds(ntz: Column) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ taken as UTC."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)


def from_epoch_seconds(seconds: Column) -> Column:
    """TIMESTAMP_NTZ of whole seconds since 1970-01-01 (UTC)."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def with_instant(parsed: DataFrame) -> DataFrame:
    """Dated rows with ``instant`` (UTC, TIMESTAMP_NTZ) and ``ts`` (epoch seconds)."""
    dated = parsed.where(F.col("datetime").isNotNull())
    return dated.withColumn("instant", to_instant(F.col("datetime"), F.col("offset_seconds"))).withColumn(
        "ts", epoch_seconds(F.col("instant"))
    )


def session_rows(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                 bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Dated rows with ``session_no`` (1, 2, ... per host), ``is_start``,
    ``prev_path`` (the path of the previous row of the same host, NULL for the
    host's first row) and ``gap_seconds`` (seconds since that row)."""
    rows = with_instant(parsed).select(
        "host", "line_id", "path", "ts",
        F.floor(F.col("ts") / bucket_seconds).alias("bucket"),
    )
    in_bucket = Window.partitionBy("host", "bucket").orderBy("ts", "line_id")
    upto_row = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_ts = F.lag("ts").over(in_bucket)
    rows = rows.select(
        "*",
        prev_ts.alias("prev_ts_in"),
        F.lag("path").over(in_bucket).alias("prev_path_in"),
        F.row_number().over(in_bucket).alias("rn"),
    ).withColumn(
        "gap_start", (F.col("prev_ts_in").isNotNull() & ((F.col("ts") - F.col("prev_ts_in")) > gap_seconds)).cast("int")
    ).withColumn("inner_starts", F.sum("gap_start").over(upto_row))
    # The windowed rows feed both the per-bucket summary and the final join.
    # A reliable checkpoint (in the shared checkpoint folder) computes the
    # parse and the shuffle once; it keeps the (host, bucket) partitioning, so
    # neither consumer shuffles the rows again.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()

    summary = rows.groupBy("host", "bucket").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("path", F.struct("ts", "line_id")).alias("last_path"),
        F.sum("gap_start").alias("bucket_inner_starts"),
    )
    over_buckets = Window.partitionBy("host").orderBy("bucket")
    summary = summary.select(
        "host", "bucket", "first_ts", "bucket_inner_starts",
        F.lag("last_ts").over(over_buckets).alias("prev_last_ts"),
        F.lag("last_path").over(over_buckets).alias("prev_last_path"),
    ).withColumn(
        "first_start",
        (F.col("prev_last_ts").isNull() | ((F.col("first_ts") - F.col("prev_last_ts")) > gap_seconds)).cast("int"),
    ).withColumn(
        "starts_before",
        F.coalesce(
            F.sum(F.col("first_start") + F.col("bucket_inner_starts")).over(
                over_buckets.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("host", "bucket", "prev_last_ts", "prev_last_path", "first_start", "starts_before")

    joined = rows.join(summary, ["host", "bucket"])
    first = F.col("rn") == 1
    return joined.select(
        "host", "line_id", "path", from_epoch_seconds(F.col("ts")).alias("instant"), "ts",
        F.when(first, F.col("first_start") == 1).otherwise(F.col("gap_start") == 1).alias("is_start"),
        (F.col("starts_before") + F.col("first_start") + F.col("inner_starts")).cast("int").alias("session_no"),
        F.when(first, F.col("prev_last_path")).otherwise(F.col("prev_path_in")).alias("prev_path"),
        (F.col("ts") - F.when(first, F.col("prev_last_ts")).otherwise(F.col("prev_ts_in"))).alias("gap_seconds"),
    )


def host_sessions(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: host, session_no, start and end instant, requests
    and distinct paths."""
    return session_rows(parsed, gap_seconds).groupBy("host", "session_no").agg(
        F.min("instant").alias("session_start"),
        F.max("instant").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
    )


def sessions_per_day(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per UTC day of their first instant, with mean requests and
    mean duration in seconds."""
    sessions = session_rows(parsed, gap_seconds).groupBy("host", "session_no").agg(
        F.min("ts").alias("t0"), F.max("ts").alias("t1"), F.min("instant").alias("start"),
        F.count(F.lit(1)).alias("requests"),
    )
    return sessions.groupBy(F.col("start").cast("date").cast("string").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("requests").alias("avg_requests"),
        F.avg(F.col("t1") - F.col("t0")).alias("avg_duration_seconds"),
    )


def peak_concurrent_visits(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per UTC day, the most sessions that run at one same second, and the first
    such second. A session runs from its first to its last second, both included,
    and counts on every day that it touches.

    Sessions are cut at midnight and reduced to how many begin and end at each
    second, so a day is at most 86,400 rows however busy it is."""
    day_seconds = 86_400
    runs = session_rows(parsed, gap_seconds).groupBy("host", "session_no").agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    first, last = (F.floor(F.col(t) / day_seconds) for t in ("t0", "t1"))
    days = runs.select("t0", "t1", F.explode(F.sequence(first, last)).alias("day"))
    start = F.greatest("t0", F.col("day") * day_seconds)
    stop = F.least(F.col("t1") + 1, (F.col("day") + 1) * day_seconds)
    changes = days.select("day", F.inline(F.array(
        F.struct(start.alias("ts"), F.lit(1).alias("change")), F.struct(stop.alias("ts"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("day", "ts").agg(F.sum("change").alias("change"))
    running = changes.select("day", "ts", F.sum("change").over(Window.partitionBy("day").orderBy("ts")).alias("sessions"))
    peak = running.groupBy("day").agg(F.max(F.struct("sessions", (-F.col("ts")).alias("back"))).alias("p"))
    return peak.select(
        from_epoch_seconds(F.col("day") * day_seconds).cast("date").cast("string").alias("date"),
        F.col("p.sessions").alias("peak_sessions"), from_epoch_seconds(-F.col("p.back")).alias("peak_at"))


def path_transitions(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Moves from one path to the next inside sessions, counted per pair."""
    moves = session_rows(parsed, gap_seconds).where(~F.col("is_start"))
    return moves.groupBy(F.col("prev_path").alias("from_path"), F.col("path").alias("to_path")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def entry_exit_pages(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per path: sessions that begin there, end there, or consist of it alone."""
    order = F.struct("ts", "line_id")
    sessions = session_rows(parsed, gap_seconds).groupBy("host", "session_no").agg(
        F.min_by("path", order).alias("first"), F.max_by("path", order).alias("last"), F.count(F.lit(1)).alias("n"))
    bounce = (F.col("n") == 1).cast("int")
    ends = sessions.select(F.inline(F.array(
        F.struct(F.col("first").alias("path"), F.lit(1).alias("entry"), bounce.alias("bounce")),
        F.struct(F.col("last").alias("path"), F.lit(0).alias("entry"), F.lit(0).alias("bounce")))))
    return ends.groupBy("path").agg(
        F.sum("entry").alias("entries"), F.sum(1 - F.col("entry")).alias("exits"), F.sum("bounce").alias("bounces"),
    ).withColumn("bounce_rate", F.try_divide("bounces", "entries"))


def out_of_order_lines(parsed: DataFrame, min_lag_seconds: int = 3600, chunk: int = LINE_CHUNK) -> DataFrame:
    """Lines logged more than ``min_lag_seconds`` before the latest instant of
    an earlier line (lower line_no) of the same landing."""
    rows = with_instant(parsed).select(
        "line_id", "batch_id", "line_no", "ts",
        F.floor(F.col("line_no") / chunk).alias("chunk"),
    )
    part = Window.partitionBy("batch_id", "chunk")
    in_chunk = part.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("prior_in", F.max("ts").over(in_chunk))
    # Materialised once (see session_rows) for the summary and the join.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    summary = rows.groupBy("batch_id", "chunk").agg(F.max("ts").alias("chunk_max"))
    before = Window.partitionBy("batch_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("batch_id", "chunk", F.max("chunk_max").over(before).alias("prior_chunks"))
    joined = rows.join(summary, ["batch_id", "chunk"])
    prior = F.greatest("prior_in", "prior_chunks")
    return joined.where((prior - F.col("ts")) > min_lag_seconds).select(
        "line_id", "batch_id", "line_no", from_epoch_seconds(F.col("ts")).alias("instant"),
        (prior - F.col("ts")).cast("bigint").alias("lag_seconds"),
    )
