"""Joins in which many rows may share one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares into which the rows of a key are dealt.
SHARES = 16


def join_spread(rows: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``small``, which has few rows per key. The rows of a
    key are dealt by their content to ``SHARES`` tasks, each with a copy of the
    key's rows of ``small``. ``how`` is ``inner``, ``left`` or ``left_semi``."""
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)).cast("int")
    copies = small.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return rows.withColumn("_share", share).join(copies, [*keys, "_share"], how).drop("_share")
