"""From raw sensor samples to complete meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.ids import meter_id_from_number
from meterlake.functions.measures import (
    active_power,
    clamp_current,
    energy_increment_ukwh,
    power_factor,
    reactive_power,
    round3,
    ukwh_to_kwh,
)
from meterlake.functions.timestamps import batch_label_from_epoch, iso_timestamp_from_epoch
from meterlake.operators.energy import (
    DEFAULT_CHUNK_SECONDS,
    opening_registers,
    running_register,
)

SAMPLE_ORDER = ["epoch_seconds", "sample_id"]


def derived_measures(samples: DataFrame) -> DataFrame:
    """Unrounded measures of each sample: floored current, active power,
    reactive power and power factor (NULL in, NULL out)."""
    p = active_power("voltage", "current", "load_factor")
    return samples.select(
        "*",
        clamp_current("current").alias("current_floored"),
        p.alias("active_power"),
        reactive_power(p, "reactive_ratio").alias("reactive_power"),
        power_factor("voltage", "current", p).alias("power_factor"),
    )


def rounded_measures(samples: DataFrame) -> DataFrame:
    """The six stored measures of each sample, rounded to three decimals last."""
    d = derived_measures(samples)
    return d.select(
        "sample_id",
        round3("voltage").alias("voltage"),
        round3("current_floored").alias("current"),
        round3("active_power").alias("active_power"),
        round3("reactive_power").alias("reactive_power"),
        round3("frequency").alias("frequency"),
        round3("power_factor").alias("power_factor"),
    )


def samples_to_readings(
    samples: DataFrame,
    registers: DataFrame | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Complete readings, one per sample with a meter number.

    Canonical meter id, ISO timestamp text, measures rounded to three
    decimals, and the meter's running energy register in kWh: per meter in
    order of epoch_seconds then sample_id, from its opening register in
    ``registers`` (0 if absent), each sample adding one second of its
    rounded active power, a negative register becoming 0.
    """
    d = derived_measures(samples.where(F.col("meter_number").isNotNull()))
    rows = d.select(
        "sample_id",
        "epoch_seconds",
        meter_id_from_number("meter_number").alias("meter_id"),
        iso_timestamp_from_epoch("epoch_seconds").alias("timestamp"),
        round3("voltage").alias("voltage"),
        round3("current_floored").alias("current"),
        round3("active_power").alias("active_power"),
        round3("reactive_power").alias("reactive_power"),
        round3("frequency").alias("frequency"),
        round3("power_factor").alias("power_factor"),
        energy_increment_ukwh(F.col("active_power")).alias("increment_ukwh"),
    )
    chunk = F.floor(F.col("epoch_seconds") / F.lit(float(chunk_seconds))).cast("long")
    out, _, _ = running_register(
        rows,
        SAMPLE_ORDER,
        chunk,
        opening=opening_registers(registers) if registers is not None else None,
    )
    return out.select(
        "sample_id",
        "meter_id",
        "timestamp",
        "voltage",
        "current",
        "active_power",
        "reactive_power",
        "frequency",
        "power_factor",
        ukwh_to_kwh(F.col("register_ukwh")).alias("total_energy_kwh"),
    )


def sample_batch_labels(samples: DataFrame) -> DataFrame:
    """sample_id and the upload batch label of the sample's UTC second."""
    return samples.select("sample_id", batch_label_from_epoch("epoch_seconds").alias("batch_label"))
