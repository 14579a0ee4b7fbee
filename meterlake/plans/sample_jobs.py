"""Jobs deriving readings from raw sensor samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.ids import meter_id_from_number
from meterlake.functions.measures import (
    active_power,
    clamp_current,
    energy_increment_ukwh,
    power_factor,
    reactive_power,
)
from meterlake.functions.timestamps import iso_timestamp_from_epoch
from meterlake.operators.samples import (
    derived_measures,
    rounded_measures,
    sample_batch_labels,
    samples_to_readings,
)
from meterlake.plans import tables
from meterlake.session import new_work_dir
from meterlake.sources.export import export_readings_csv


def floored_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's current floored at zero (sensor offsets removed)."""
    return tables.sensor_samples(spark, folder).select(
        "sample_id", clamp_current("current").alias("current")
    )


def sample_active_power(spark: SparkSession, folder: str) -> DataFrame:
    """Active power of each sample: voltage x floored current x load factor."""
    return tables.sensor_samples(spark, folder).select(
        "sample_id", active_power("voltage", "current", "load_factor").alias("active_power")
    )


def sample_reactive_power(spark: SparkSession, folder: str) -> DataFrame:
    """Reactive power of each sample: active power x reactive ratio."""
    p = active_power("voltage", "current", "load_factor")
    return tables.sensor_samples(spark, folder).select(
        "sample_id", reactive_power(p, "reactive_ratio").alias("reactive_power")
    )


def sample_power_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Power factor of each sample, clamped to [0, 1]."""
    p = active_power("voltage", "current", "load_factor")
    return tables.sensor_samples(spark, folder).select(
        "sample_id", power_factor("voltage", "current", p).alias("power_factor")
    )


def sample_energy_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-kWh one second of each sample's rounded power adds to its register."""
    d = derived_measures(tables.sensor_samples(spark, folder))
    return d.select(
        "sample_id", energy_increment_ukwh(F.col("active_power")).alias("energy_increment_ukwh")
    )


def sample_rounded_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The six stored measures of each sample, rounded to three decimals."""
    return rounded_measures(tables.sensor_samples(spark, folder))


def sample_meter_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical meter id of each sample's meter number."""
    return tables.sensor_samples(spark, folder).select(
        "sample_id", meter_id_from_number("meter_number").alias("meter_id")
    )


def sample_iso_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The collectors' timestamp text of each sample's epoch time."""
    return tables.sensor_samples(spark, folder).select(
        "sample_id", iso_timestamp_from_epoch("epoch_seconds").alias("timestamp")
    )


def sample_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The upload batch label (UTC second) of each sample."""
    return sample_batch_labels(tables.sensor_samples(spark, folder))


def readings_from_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Complete readings from samples, also written as headered CSV files
    that the streaming job can read. Returns the readings written."""
    work = new_work_dir(spark, "samples-to-readings")
    readings = samples_to_readings(
        tables.sensor_samples(spark, folder), tables.energy_registers(spark, folder)
    )
    readings.write.mode("errorifexists").parquet(f"{work}/readings")
    stored = spark.read.parquet(f"{work}/readings")
    export_readings_csv(stored, f"{work}/csv", rows_per_file=1_000_000)
    return stored
