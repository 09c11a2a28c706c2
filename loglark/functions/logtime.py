"""Reading the logged time ``dd/Mon/yyyy:HH:mm:ss +hhmm``.

Servers log their local wall clock followed by their UTC offset. Day and month
results use the wall clock as logged, never a converted instant, so a request
logged at ``31/Jul/1995:23:30:00 -0400`` belongs to 31 July. Sessions and
event-time windows need a common clock and use the instant (wall clock minus
the offset).

The time is split with one regular expression and rebuilt with
``try_make_timestamp_ntz``: the month abbreviation may be in any case, day and
clock fields may have one or two digits, and impossible dates (30 February,
hour 24, second 60) give NULL instead of rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_TIME_PATTERN = (
    r"^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"(?: ([+-])((?:[01][0-9]|2[0-3]))([0-5][0-9]))?\z"
)
# The parts are joined behind a leading line feed, which a logged time never
# holds, so a match is recognisable by its part count.
_SEP = "\n"
_PARTS = "".join(_SEP + f"${i}" for i in range(1, 10))


def time_parts(time: Column) -> Column:
    """ARRAY of day, month, year, hour, minute, second, offset sign, hours and
    minutes (index 1-9), or NULL when the text is not a log time."""
    parts = F.split(F.regexp_replace(time, F.lit(_TIME_PATTERN), F.lit(_PARTS)), _SEP, -1)
    return F.when(F.size(parts) == 10, parts)


def _month_number(abbrev: Column) -> Column:
    lowered = F.lower(abbrev)
    expr = None
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        expr = (F.when(lowered == name, F.lit(number)) if expr is None
                else expr.when(lowered == name, F.lit(number)))
    return expr


def parse_log_time(time: Column) -> Column:
    """TIMESTAMP_NTZ of the logged wall clock, offset ignored; NULL if unreadable."""
    return wall_clock(time_parts(time))


def wall_clock(parts: Column) -> Column:
    """TIMESTAMP_NTZ from :func:`time_parts`; NULL for impossible dates."""
    year = F.get(parts, 3).cast("int")
    second = F.get(parts, 6).cast("int")
    stamp = F.try_make_timestamp_ntz(
        year,
        _month_number(F.get(parts, 2)),
        F.get(parts, 1).cast("int"),
        F.get(parts, 4).cast("int"),
        F.get(parts, 5).cast("int"),
        second,
    )
    return F.when((year >= 1) & (second < 60), stamp)


def offset_seconds(time: Column) -> Column:
    """The logged UTC offset in seconds (east positive); NULL when none was logged
    or the time does not parse."""
    return offset_of(time_parts(time))


def offset_of(parts: Column) -> Column:
    """Offset in seconds from :func:`time_parts`, NULL when none was logged."""
    sign = F.get(parts, 7)
    magnitude = F.get(parts, 8).cast("int") * 3600 + F.get(parts, 9).cast("int") * 60
    return F.when(sign == "-", -magnitude).when(sign == "+", magnitude)


def to_instant(wall: Column, offset: Column) -> Column:
    """UTC instant as TIMESTAMP_NTZ: the wall clock minus the offset, or the
    wall clock itself when no offset was logged."""
    return F.timestamp_add("SECOND", -F.coalesce(offset, F.lit(0)), wall)


def iso_date(wall: Column) -> Column:
    """``yyyy-MM-dd`` of a wall-clock timestamp."""
    return wall.cast("date").cast("string")


def iso_month(date: Column) -> Column:
    """``yyyy-MM`` of an ISO date string."""
    return F.substring(date, 1, 7)
