"""Jobs over the typed readings table: event times, windows, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.timestamps import canonical_timestamp_text, parse_event_time
from meterlake.operators.quality import first_delivery_only, split_readings
from meterlake.operators.series import metric_series, preview
from meterlake.operators.window_averages import window_averages
from meterlake.plans import tables
from meterlake.session import new_work_dir


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's event time next to the time text it was sent with."""
    return tables.readings(spark, folder).select(
        "source_file", "line_no", "arrived_at", "timestamp",
        parse_event_time("timestamp").alias("event_time"),
    )


def canonical_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's time rewritten in the one canonical UTC text form."""
    return tables.readings(spark, folder).select(
        "source_file", "line_no", "arrived_at", "timestamp",
        canonical_timestamp_text("timestamp").alias("canonical_timestamp"),
    )


def five_minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Every five-minute window of every meter with all five means."""
    return window_averages(tables.readings(spark, folder), "5 minutes")


def hourly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The same aggregation over one-hour windows, for long dashboard ranges."""
    return window_averages(tables.readings(spark, folder), "1 hour")


def voltage_series_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The voltage panel computed straight from readings."""
    return metric_series(five_minute_averages(spark, folder), "avg_voltage")


def readings_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 20 raw readings with all columns."""
    return preview(tables.readings(spark, folder))


def first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the first delivery of each source file only."""
    return first_delivery_only(tables.readings(spark, folder))


def quarantine_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Split readings into a clean table and a quarantine table with reasons;
    returns the quarantine table."""
    work = new_work_dir(spark, "readings-quarantine")
    clean, quarantined = split_readings(tables.readings(spark, folder))
    clean.write.mode("errorifexists").parquet(f"{work}/clean")
    quarantined.write.mode("errorifexists").parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")

