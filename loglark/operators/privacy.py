"""Publishing the parsed log without naming people.

Pseudonyms are HMAC-SHA-256 values under a secret key: equal for equal inputs,
and beyond guessing for anyone without the key. All of it is built-in column
expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglark.functions import resource_of

_BLOCK_BYTES = 64


def keyed_digest(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text, as lowercase hexadecimal digits."""
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def anonymised_log(parsed: DataFrame, key: bytes) -> DataFrame:
    """The parsed log with pseudonyms for hosts and users, and paths without
    query string and fragment, which can hold personal data.

    The same key gives the same pseudonyms in every run. A missing user stays
    ``-``. Query plans and event logs hold the key, so keep them as private."""
    if not key:
        raise ValueError("pseudonyms need a key")
    user = keyed_digest(F.concat(F.lit("user "), "user"), key)
    return parsed.select(
        "line_id",
        keyed_digest(F.concat(F.lit("host "), "host"), key).alias("host_id"),
        F.when(F.col("user") == "-", F.lit("-")).otherwise(user).alias("user_id"),
        "datetime", resource_of(F.col("path")).alias("resource"), "status", "size")
