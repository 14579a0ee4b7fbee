"""Reports on the meter fleet: when meters were silent, and when their power was
far from its usual level."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.timestamps import parse_event_time
from meterlake.operators.curation import distinct_rows, is_meter_id, repaired_meter_id


def reporting_gaps(
    readings: DataFrame,
    registers: DataFrame,
    start: datetime,
    end: datetime,
    window: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Per meter, each maximal run of windows between ``start`` and ``end`` in
    which it sent no reading: gap_start, gap_end and missing_windows.

    Meters are the usable, repaired ids of both tables, so one that was silent
    throughout has a single gap. Any reading with a valid time counts, whatever
    its measures. What is gathered per meter is a set of window numbers, which
    the length of the period bounds.
    """
    count, width = (end - start) // window, window // timedelta(microseconds=1)
    first = F.unix_micros(F.lit(start).cast("timestamp"))
    number = F.floor((F.unix_micros(parse_event_time("timestamp")) - first) / width).cast("int")
    rows = readings.select(repaired_meter_id().alias("meter_id"), number.alias("n"))
    rows = rows.union(registers.select(repaired_meter_id().alias("meter_id"), F.lit(None).cast("int").alias("n")))
    covered = F.collect_set(F.when(F.col("n").between(0, count - 1), F.col("n")))
    meters = rows.where(is_meter_id(F.col("meter_id"))).groupBy("meter_id").agg(covered.alias("covered"))
    points = F.array_sort(F.concat(F.array(F.lit(-1), F.lit(count)), "covered"))
    pairs = F.zip_with("points", F.slice("points", 2, count + 2), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    gaps = meters.select("meter_id", points.alias("points")).select("meter_id", F.explode(F.filter(pairs, lambda g: g.b - g.a > 1)).alias("gap"))
    return gaps.select(
        "meter_id",
        F.timestamp_micros(first + (F.col("gap.a") + 1).cast("long") * width).alias("gap_start"),
        F.timestamp_micros(first + F.col("gap.b").cast("long") * width).alias("gap_end"),
        (F.col("gap.b") - F.col("gap.a") - 1).cast("long").alias("missing_windows"),
    )


def consumption_anomalies(windows: DataFrame, history: DataFrame, limit: float = 3.0) -> DataFrame:
    """Windows whose mean power is more than ``limit`` standard deviations from
    the meter's mean in the stored ``history``, with that mean and the
    deviation, negative when below.

    Stored rows that are repeated exactly count once. Meters without an id,
    without history or with a constant one are not judged.
    """
    power = F.col("avg_active_power")
    usual = distinct_rows(history).where("meter_id is not null").groupBy("meter_id").agg(
        F.avg(power).alias("usual_power"), F.stddev_samp(power).alias("_s"), (F.min(power) < F.max(power)).alias("_varies")
    )
    judged = windows.join(usual.where("_varies"), "meter_id").withColumn("deviation", (power - F.col("usual_power")) / F.col("_s"))
    return judged.where(F.abs("deviation") > limit).select(
        "meter_id", "window_start", "window_end", "avg_active_power", "usual_power", "deviation"
    )
