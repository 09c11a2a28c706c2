"""Column expressions shared by every job."""

from loglark.functions.text import lenient_utf8, strip_final_cr, is_blank
from loglark.functions.logformat import (
    LOG_PATTERN,
    log_fields,
    log_parts,
    is_record,
    field,
    record_tail,
    size_value,
    request_tokens,
    request_method,
    request_path,
    request_protocol,
    resource_of,
)
from loglark.functions.logtime import (
    time_parts,
    wall_clock,
    offset_of,
    parse_log_time,
    offset_seconds,
    to_instant,
    iso_date,
    iso_month,
)

__all__ = [
    "lenient_utf8",
    "strip_final_cr",
    "is_blank",
    "LOG_PATTERN",
    "log_fields",
    "log_parts",
    "is_record",
    "field",
    "record_tail",
    "size_value",
    "request_tokens",
    "request_method",
    "request_path",
    "request_protocol",
    "resource_of",
    "time_parts",
    "wall_clock",
    "offset_of",
    "parse_log_time",
    "offset_seconds",
    "to_instant",
    "iso_date",
    "iso_month",
]
