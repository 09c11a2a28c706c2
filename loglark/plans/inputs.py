"""The inputs most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglark.operators.parse import parse_records
from loglark.sources import tables
from loglark.sources.landings import current_texts


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded lines of the current landing of every file name."""
    return current_texts(tables.log_lines(spark, data_dir), tables.log_batches(spark, data_dir))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed log of the current landings (repeated lines kept)."""
    return parse_records(texts(spark, data_dir))
