"""Turning landed line bytes into text.

Log files are not always valid UTF-8: raw TLS handshakes hit the port, clients
send Latin-1 paths, and some writers end every line with CR. The rules here
read the bytes as UTF-8, drop every byte that is not part of a well-formed
sequence (keeping real U+FFFD characters and byte-order marks), and remove one
final carriage return. All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"
# A landed line never holds a line feed (files are split on it), so the line
# feed can stand in for genuine U+FFFD characters while invalid bytes are
# repaired into U+FFFD and then deleted.
_PLACEHOLDER = "\n"

# ASCII white space as the log format understands it.
ASCII_SPACE_CLASS = "[ \\t\\r\\n\\x0B\\f]"


def strip_final_cr(text: Column) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def lenient_utf8(raw: Column) -> Column:
    """Decode line bytes as UTF-8, dropping invalid bytes and one final CR.

    ``raw`` may be BINARY or a STRING holding unchecked bytes (as the text
    source returns them).
    """
    text = raw.cast("string")
    guarded = F.replace(text, F.lit(REPLACEMENT_CHAR), F.lit(_PLACEHOLDER))
    repaired = F.replace(F.make_valid_utf8(guarded), F.lit(REPLACEMENT_CHAR), F.lit(""))
    restored = F.replace(repaired, F.lit(_PLACEHOLDER), F.lit(REPLACEMENT_CHAR))
    # Nearly every line is valid already; only the others pay for the repair.
    return strip_final_cr(F.when(F.is_valid_utf8(text), text).otherwise(restored))


def is_blank(text: Column) -> Column:
    """True when the text is empty or only ASCII white space."""
    return text.rlike("^" + ASCII_SPACE_CLASS + "*\\z")
