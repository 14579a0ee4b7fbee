"""Voltage percentiles from small summaries stored with the five-minute windows.

A summary is a KLL sketch: it keeps all values of a small window and a bounded
sample of a large one, and sketches can be merged. So any longer range gets its
percentiles from the stored summaries, without the readings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.window_averages import FIVE_MINUTES, with_event_time

#: The larger, the more exact: with 400, shares are off by less than 0.01 almost always.
SKETCH_SIZE = 400
POWER_QUALITY = {"p05_voltage": 0.05, "median_voltage": 0.5, "p95_voltage": 0.95}


def voltage_summaries(readings: DataFrame) -> DataFrame:
    """One row per meter and five-minute window with a voltage: its exact number of
    ``readings`` and the ``summary`` of their voltages."""
    timed = with_event_time(readings).where("event_time is not null and voltage is not null")
    windows = timed.groupBy("meter_id", F.window("event_time", FIVE_MINUTES).start.alias("window_start"))
    return windows.agg(F.count("*").alias("readings"), F.kll_sketch_agg_double("voltage", SKETCH_SIZE).alias("summary"))


def voltage_percentiles(summaries: DataFrame, unit: str = "hour", shares: Mapping[str, float] = POWER_QUALITY) -> DataFrame:
    """Percentiles per meter and UTC ``unit`` ('hour', 'day', ...), each a voltage
    that occurs there, under the names of ``shares``."""
    ranges = summaries.groupBy("meter_id", F.date_trunc(unit, "window_start").alias(f"{unit}_start"))
    merged = ranges.agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))
    found = [F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in shares.items()]
    return merged.select("meter_id", f"{unit}_start", "readings", *found)
