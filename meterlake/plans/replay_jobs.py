"""What a one-file-per-micro-batch stream over the readings would drop and
hold open, computed as batch jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.replay import dropped_late_rows, emitted_windows, pending_windows
from meterlake.plans import tables


def late_rows_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, the readings the watermark dropped as too late."""
    return dropped_late_rows(tables.readings(spark, folder))


def open_windows_at_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the stream still holds open after its last batch."""
    return pending_windows(tables.readings(spark, folder))


def closed_windows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the file-per-batch stream emits, computed without streaming."""
    return emitted_windows(tables.readings(spark, folder))
