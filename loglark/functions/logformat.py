"""The access-log record pattern and the rules for its fields.

A line in Common Log Format reads::

    host identity user [time] "request" status size

optionally followed by ``"referrer" "agent"``. The record pattern below is the
one the classic Hive RegexSerDe table, the MapReduce cleaner and the file
parser all share. In Java's regex dialect ``\\S`` excludes exactly the ASCII
white space characters (space, tab, CR, LF, VT, FF) and ``\\d`` is an ASCII
digit; ``(?s)`` lets ``.`` match any character, including U+0085 and U+2028.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shared access-log record pattern: host, identity, user, time, request,
# status, size.
LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[(.*?)\] "(.*?)" (\d{3}) (\S+)'

FIELD_NAMES = ("host", "identity", "user", "time", "request", "status", "size")

# Lines are split on line feeds, so no text holds one; it separates the seven
# captured groups after a single regex evaluation per line.
_SEP = "\n"
_JOINED_GROUPS = _SEP.join(f"${i}" for i in range(1, 8))


def log_parts(text: Column, full: bool = False, tail: bool = False) -> Column:
    """ARRAY of the seven captured fields when the line matches, else a
    one-element array; see :func:`is_record`.

    ``full=False`` accepts a line that *starts* with a record (trailing
    referrer and agent are ignored), as the file parser and the cleaner do.
    ``full=True`` requires the record to span the whole text, as the raw table
    does. ``tail=True`` appends what follows the record as an eighth element.
    The pattern is evaluated once per line.
    """
    rest = r"\z" if full else "(.*)"
    groups = _JOINED_GROUPS + (_SEP + "$8" if tail else "")
    joined = F.regexp_replace(text, F.lit("(?s)" + LOG_PATTERN + rest), F.lit(groups))
    return F.split(joined, _SEP, -1)


def is_record(parts: Column) -> Column:
    """True when :func:`log_parts` matched."""
    return F.size(parts) >= len(FIELD_NAMES)


def log_fields(text: Column, full: bool = False) -> Column:
    """ARRAY of the seven captured fields, or NULL when the line does not match."""
    parts = log_parts(text, full)
    return F.when(is_record(parts), parts)


def field(fields: Column, name: str) -> Column:
    """One field of a :func:`log_fields` array by name."""
    return F.get(fields, FIELD_NAMES.index(name))


def record_tail(fields: Column) -> Column:
    """What follows the record, of an array made with ``tail=True``."""
    return F.get(fields, len(FIELD_NAMES))


def size_value(token: Column) -> Column:
    """Response size as BIGINT: ``-`` is 0, a decimal integer within 64 bits is
    its value, anything else (``n/a``, ``12.5``, ``1e3``) is NULL."""
    return (
        F.when(token == "-", F.lit(0).cast("bigint"))
        .when(token.rlike(r"^-?[0-9]+\z"), token.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def request_tokens(request: Column) -> Column:
    """Maximal runs of non-white-space characters of the request."""
    return F.regexp_extract_all(request, F.lit(r"\S+"), 0)


def request_method(tokens: Column) -> Column:
    """First request token (the method), NULL if the request is blank."""
    return F.get(tokens, 0)


def request_path(tokens: Column, request: Column) -> Column:
    """Second request token, or the whole request when it has fewer tokens."""
    return F.coalesce(F.get(tokens, 1), request)


def request_protocol(tokens: Column) -> Column:
    """Third request token (the protocol), NULL if missing."""
    return F.get(tokens, 2)


def resource_of(path: Column) -> Column:
    """The path without query string or fragment."""
    return F.substring_index(F.substring_index(path, "?", 1), "#", 1)
