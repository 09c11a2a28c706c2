"""Parsing decoded lines into records.

Three views of the same lines serve different jobs:

- :func:`parse_records` is the parsed log: lines that *start* with a record,
  with typed time, day, month and request parts. Lines that do not parse are
  left out (and can be set aside with :func:`unparsed_lines`).
- :func:`raw_records` is the raw table: one row per line, the seven fields as
  text when the *whole* line is a record and all-NULL otherwise.
- :func:`warehouse_rows` projects raw rows into warehouse rows (no time, a day
  string, a numeric size), filtering nothing.

Every column is a built-in expression, so each stays in whole-stage code
generation and the record pattern runs once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions import (
    field,
    is_blank,
    is_record,
    log_parts,
    iso_date,
    iso_month,
    log_fields,
    offset_of,
    request_method,
    request_path,
    request_protocol,
    request_tokens,
    size_value,
    time_parts,
    wall_clock,
)

PARSED_COLUMNS = (
    "line_id", "host", "identity", "user", "time", "datetime", "date", "month",
    "request", "method", "path", "protocol", "status", "size",
)
RAW_COLUMNS = ("line_id", "host", "identity", "user", "time", "request", "status", "size")
WAREHOUSE_COLUMNS = ("host", "identity", "user", "request", "status", "size", "log_date")


def matched_records(texts: DataFrame, keep: list[str] | tuple[str, ...], full: bool = False,
                    tail: bool = False) -> DataFrame:
    """Rows of ``texts`` whose text is a record, with the seven fields as ``_f``
    (``tail``: and what follows them).

    The optional record is exploded (zero or one row per line) rather than
    filtered: a filter on the match would be pushed below the projection and
    evaluate the pattern a second time.
    """
    parts = texts.select(*keep, log_parts(F.col("text"), full, tail).alias("_p"))
    return parts.select(*keep, F.explode(F.when(is_record(F.col("_p")), F.array(F.col("_p")))).alias("_f"))


def parse_records(texts: DataFrame, keep: tuple[str, ...] = ("line_id", "batch_id", "line_no")) -> DataFrame:
    """Parsed log rows of decoded lines (``line_id, batch_id, line_no, text``).

    Output: the parsed-log columns plus ``batch_id``, ``line_no`` (or the columns
    to ``keep`` in place of these and ``line_id``) and
    ``offset_seconds`` (the logged UTC offset, NULL when none was logged).
    Repeated lines are kept.
    """
    matched = matched_records(texts, keep)
    fields = matched.select(
        *keep,
        *[field(F.col("_f"), name).alias(name) for name in ("host", "identity", "user", "time", "request")],
        field(F.col("_f"), "status").cast("int").alias("status"),
        size_value(field(F.col("_f"), "size")).alias("size"),
    )
    parts = fields.select(
        "*",
        time_parts(F.col("time")).alias("_t"),
        request_tokens(F.col("request")).alias("_r"),
    )
    # The derived columns come out of a one-row generator: a filter on them
    # (``date IS NOT NULL``, ``path = ...``) then stays above it instead of
    # being pushed below and re-evaluating the time pattern at each use, and
    # nested-column pruning drops the fields a query does not read (a query on
    # paths never evaluates the time pattern).
    derived = F.struct(
        wall_clock(F.col("_t")).alias("datetime"),
        # Only meaningful where datetime is not NULL.
        offset_of(F.col("_t")).alias("offset_seconds"),
        request_method(F.col("_r")).alias("method"),
        request_path(F.col("_r"), F.col("request")).alias("path"),
        request_protocol(F.col("_r")).alias("protocol"),
    )
    exploded = parts.select(
        *keep, "host", "identity", "user", "time", "request", "status", "size",
        F.explode(F.array(derived)).alias("_d"),
    )
    wall = F.col("_d.datetime")
    return exploded.select(
        *keep, "host", "identity", "user", "time", wall.alias("datetime"),
        iso_date(wall).alias("date"),
        iso_month(iso_date(wall)).alias("month"),
        "request",
        *[F.col(f"_d.{c}").alias(c) for c in ("method", "path", "protocol")],
        "status", "size",
        F.col("_d.offset_seconds").alias("offset_seconds"),
    )


def parsed_log(texts: DataFrame) -> DataFrame:
    """The 14-column parsed log (``line_id`` plus the 13 parsed columns)."""
    return parse_records(texts).select(*PARSED_COLUMNS)


def unparsed_lines(texts: DataFrame) -> DataFrame:
    """Lines the parser cannot read, with a reason: ``blank`` or ``unparsed``."""
    return texts.where(~is_record(log_parts(F.col("text")))).select(
        "line_id", "batch_id", "line_no", "text",
        F.when(is_blank(F.col("text")), F.lit("blank")).otherwise(F.lit("unparsed")).alias("reason"),
    )


def raw_records(texts: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line: the seven fields when the whole line is a record,
    otherwise all NULL (trailing referrer/agent, truncated, blank, foreign).
    Columns to ``keep`` stay if there are any."""
    ids = [c for c in texts.columns if c in keep]
    full = texts.select(*ids, log_fields(F.col("text"), full=True).alias("_f"))
    return full.select(
        *ids,
        *[field(F.col("_f"), name).alias(name) for name in ("host", "identity", "user", "time", "request")],
        field(F.col("_f"), "status").cast("int").alias("status"),
        field(F.col("_f"), "size").alias("size"),
    )


def log_date_of(time) -> "F.Column":
    """The stored day: the first 11 characters of the time, unvalidated;
    NULL for a NULL or empty time."""
    return F.when(F.length(time) > 0, F.substring(time, 1, 11))


def warehouse_rows(raw: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Warehouse rows of raw rows: drop the time, derive ``log_date``, make
    size numeric (``-`` is 0). No row is filtered and repeats stay."""
    return raw.select(
        *[c for c in raw.columns if c in keep],
        "host", "identity", "user", "request", "status",
        size_value(F.col("size")).alias("size"),
        log_date_of(F.col("time")).alias("log_date"),
    )
