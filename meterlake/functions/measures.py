"""Electrical measures derived from sensor values.

NULL in gives NULL out: a clamp never turns a missing value into 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the apparent power before dividing, so that no load gives 0.
APPARENT_POWER_EPSILON = 1e-6
MILLI = 1_000
MICRO = 1_000_000
# Milliwatt-seconds in one micro-kilowatt-hour.
MILLIWATT_SECONDS_PER_UKWH = 3_600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_current(current="current") -> Column:
    """Current floored at zero; negative sensor offsets become 0.0."""
    c = _col(current)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def active_power(voltage="voltage", current="current", load_factor="load_factor") -> Column:
    """Active power in watts: V x floored I x load factor, unrounded."""
    return _col(voltage) * clamp_current(current) * _col(load_factor)


def reactive_power(power: Column, ratio="reactive_ratio") -> Column:
    """Reactive power as active power times the reactive ratio."""
    return power * _col(ratio)


def power_factor(voltage="voltage", current="current", power: Column | None = None) -> Column:
    """Active over apparent power, clamped to [0, 1]; NULL when an input is NULL."""
    v, c = _col(voltage), clamp_current(current)
    p = power if power is not None else _col("active_power")
    ratio = F.try_divide(p, v * c + F.lit(APPARENT_POWER_EPSILON))
    return F.when(ratio.isNotNull(), F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)))


def round3(value) -> Column:
    """Round half away from zero to the three decimals readings are stored with."""
    return F.round(_col(value), 3)


def milliwatts(power="active_power") -> Column:
    """Power in whole milliwatts (exact for values with three decimals)."""
    return F.round(_col(power) * F.lit(MILLI)).cast("long")


def _div_half_away(numerator: Column, denominator: int) -> Column:
    """Integer division rounded half away from zero, in exact long arithmetic."""
    a = F.abs(numerator) + F.lit(denominator // 2)
    q = ((a - F.pmod(a, F.lit(denominator))) / F.lit(denominator)).cast("long")
    return F.signum(numerator).cast("long") * q


def ukwh_increment(mw: Column, seconds: int = 1) -> Column:
    """Micro-kWh that ``seconds`` of ``mw`` milliwatts add, rounded half away from zero."""
    return _div_half_away(mw * F.lit(seconds), MILLIWATT_SECONDS_PER_UKWH)


def energy_increment_ukwh(power="active_power", seconds: int = 1) -> Column:
    """Energy one reading adds to its meter: one second of its power, in micro-kWh.

    The power is first rounded to the stored three decimals.
    """
    return ukwh_increment(milliwatts(round3(power)), seconds)


def kwh_to_ukwh(kwh="total_energy_kwh") -> Column:
    """A register value in kWh (six decimals) as whole micro-kWh."""
    return F.round(_col(kwh) * F.lit(MICRO)).cast("long")


def ukwh_to_kwh(ukwh: Column) -> Column:
    """Whole micro-kWh back to kWh."""
    return ukwh.cast("double") / F.lit(float(MICRO))
