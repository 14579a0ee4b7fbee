"""Operational jobs: delivery lag, voltage excursions, daily energy, changed re-uploads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.monitoring import (
    collector_health,
    daily_energy,
    delivery_lag,
    outage_intervals,
    redelivered_changes,
    voltage_excursions,
)
from meterlake.operators.fleet import consumption_anomalies, reporting_gaps
from meterlake.operators.percentiles import voltage_percentiles, voltage_summaries
from meterlake.operators.window_averages import window_averages
from meterlake.plans import tables
from meterlake.session import new_work_dir

#: The two days whose silent windows are reported unless others are given.
PERIOD_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
PERIOD_END = datetime(2026, 3, 4, tzinfo=timezone.utc)


def file_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, how long after its newest reading it landed."""
    return delivery_lag(tables.readings(spark, folder))


def stored_voltage_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored windows whose mean voltage is outside the supply band."""
    return voltage_excursions(tables.window_history(spark, folder))


def meter_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy each meter used per UTC day, from the resumed registers."""
    return daily_energy(tables.readings(spark, folder), tables.energy_registers(spark, folder))


def changed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of re-uploaded files that differ from the first delivery."""
    return redelivered_changes(tables.readings(spark, folder))


def meter_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive zero-voltage readings per meter."""
    return outage_intervals(tables.readings(spark, folder))


def meter_reporting_gaps(
    spark: SparkSession, folder: str, start: datetime = PERIOD_START, end: datetime = PERIOD_END
) -> DataFrame:
    """When each known meter sent no readings, silent meters included."""
    return reporting_gaps(tables.readings(spark, folder), tables.energy_registers(spark, folder), start, end)


def unusual_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows whose power is far from the meter's usual level."""
    return consumption_anomalies(window_averages(tables.readings(spark, folder)), tables.window_history(spark, folder))


def collector_hourly_health(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows, quarantined and late rows per collector and hour."""
    return collector_health(tables.readings(spark, folder))


def hourly_voltage_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of the voltages with each five-minute window, and take the
    percentiles of every hour from these."""
    path = new_work_dir(spark, "voltage-summaries")
    voltage_summaries(tables.readings(spark, folder)).write.parquet(path)
    return voltage_percentiles(spark.read.parquet(path))
