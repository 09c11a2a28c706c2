"""The cleaning job: distinct records as sorted tab-separated lines.

Each line that starts with a record becomes its seven fields joined by tabs,
with a size of ``-`` replaced by ``0`` (other sizes kept as text) and anything
after the record ignored. Identical records collapse to one line; the output is
sorted by the lines' UTF-8 bytes.

Deduplication runs first as a grouped aggregation with map-side combining, so
a record repeated millions of times is collapsed inside each task before the
shuffle; the distinct lines are then range-partitioned and sorted for the
ordered write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions import field
from loglark.operators.parse import matched_records

_TSV_FIELDS = ("host", "identity", "user", "time", "request", "status")


def clean_records(texts: DataFrame) -> DataFrame:
    """``line``: one tab-joined record per distinct record, sorted by bytes."""
    return record_lines(texts).distinct().orderBy("line")


def record_lines(texts: DataFrame, *keep: str) -> DataFrame:
    """The tab-joined record of every line that has one, beside the columns ``keep``."""
    fields = matched_records(texts, keep)
    size = field(F.col("_f"), "size")
    line = F.concat_ws(
        "\t",
        *[field(F.col("_f"), name) for name in _TSV_FIELDS],
        F.when(size == "-", F.lit("0")).otherwise(size),
    )
    return fields.select(*keep, line.alias("line"))
