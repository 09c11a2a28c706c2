"""Ranking helpers.

Top-k reports sort groups by a measure descending and break ties by the key in
ascending code-point order with NULL last, so results are deterministic. Spark
plans ``orderBy(...).limit(n)`` as ``TakeOrderedAndProject``: every partition
keeps its own n best rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, key: str | list[str], measure: str, n: int = 10) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.desc(measure), *[F.asc_nulls_last(k) for k in keys]).limit(n)


def count_top_k(df: DataFrame, key: str, count_name: str = "count", n: int = 10) -> DataFrame:
    """The n most frequent values of ``key`` with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, key, count_name, n)


def top_k_per_group(df: DataFrame, group: str, key: str, measure: str, n: int, rank_name: str = "rank") -> DataFrame:
    """The n best rows of every group, ranked 1..n.

    The ``rank <= n`` filter over ``row_number`` lets Spark insert a
    window-group limit below the shuffle, so each group sends at most n rows
    per partition to the final ranking.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc_nulls_last(key))
    return (
        df.withColumn(rank_name, F.row_number().over(w))
        .where(F.col(rank_name) <= n)
        .withColumn(rank_name, F.col(rank_name).cast("int"))
    )
