"""Operational views over readings and stored windows: delivery lag, voltage
excursions, daily energy and changed re-uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.timestamps import parse_event_time
from meterlake.operators.energy import EVENT_ORDER, daily_registers, time_chunk
from meterlake.operators.quality import first_delivery_only
from meterlake.operators.replay import replay_rows
from meterlake.schemas import MEASURE_COLUMNS

# Supply voltage band: nominal 230 V plus or minus 10 percent.
NOMINAL_VOLTAGE = 230.0
VOLTAGE_TOLERANCE = 0.10


def delivery_lag(readings: DataFrame) -> DataFrame:
    """Per file, at its first delivery: rows, the greatest valid reading time,
    and how many seconds after it the file landed. The largest lags size the
    watermark of a stream, which reads no file again."""
    return (
        first_delivery_only(readings).withColumn("event_time", parse_event_time("timestamp"))
        .groupBy("source_file", "arrived_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("max_event_time"))
        .withColumn(
            "lag_seconds",
            (F.unix_micros("arrived_at") - F.unix_micros("max_event_time")) / F.lit(1_000_000.0),
        )
    )


def voltage_excursions(
    windows: DataFrame, nominal: float = NOMINAL_VOLTAGE, tolerance: float = VOLTAGE_TOLERANCE
) -> DataFrame:
    """Stored windows whose mean voltage lies outside the supply band, marked
    'under' or 'over'. Windows without a mean are not reported."""
    low, high = nominal * (1 - tolerance), nominal * (1 + tolerance)
    v = F.col("avg_voltage")
    return windows.where((v < low) | (v > high)).select(
        "meter_id", "window_start", "window_end", "avg_voltage",
        F.when(v < low, F.lit("under")).otherwise(F.lit("over")).alias("excursion"),
    )


def daily_energy(readings: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Energy each meter used per UTC day: the register after the day's last
    counted reading minus the register on entering the day (the previous
    day's closing, or the opening snapshot, or 0)."""
    days = daily_registers(readings, opening)
    return days.select(
        "meter_id", "day", "readings", "closing_kwh",
        F.round(F.col("closing_kwh") - F.col("entry_kwh"), 6).alias("energy_kwh"),
    )


def redelivered_changes(readings: DataFrame) -> DataFrame:
    """Rows of later deliveries of a file whose measures differ from the first
    delivery's row at the same line (NULL-safe), with both values of the
    first differing measure. These are the changes a file stream ignores.

    Where the first delivery repeats a line with other values, a later row is
    changed only if it equals none of them, and it is compared with the smallest
    (NULL before any value, column by column)."""
    fields = ["meter_id", "timestamp"] + MEASURE_COLUMNS
    firsts = readings.groupBy("source_file").agg(F.min("arrived_at").alias("first_arrived_at"))
    tagged = readings.join(firsts, "source_file")
    delivered = tagged.where(F.col("arrived_at") == F.col("first_arrived_at")).select(
        "source_file", "line_no", F.struct(*[F.col(c).alias(f"first_{c}") for c in fields]).alias("_first")
    )
    first = delivered.groupBy("source_file", "line_no").agg(F.min("_first").alias("_first")).select("source_file", "line_no", "_first.*")
    later = tagged.where(F.col("arrived_at") > F.col("first_arrived_at")).withColumn("_row", F.struct(*[F.col(c).alias(f"first_{c}") for c in fields]))
    known = delivered.select(F.col("source_file").alias("_s"), F.col("line_no").alias("_l"), "_first")
    later = later.join(known, (F.col("source_file") == F.col("_s")) & (F.col("line_no") == F.col("_l")) & F.col("_row").eqNullSafe(F.col("_first")), "left_anti")
    both = later.join(first, ["source_file", "line_no"])
    changed = None
    for c in fields:
        differs = ~F.col(c).eqNullSafe(F.col(f"first_{c}"))
        changed = F.when(differs, F.lit(c)) if changed is None else changed.when(differs, F.lit(c))
    both = both.withColumn("changed_column", changed).where(F.col("changed_column").isNotNull())
    value = lambda prefix: F.coalesce(*[
        F.when(F.col("changed_column") == c, F.col(f"{prefix}{c}").cast("string")) for c in fields
    ])
    return both.select(
        "source_file", "line_no", "first_arrived_at", "arrived_at", "changed_column",
        value("first_").alias("first_value"), value("").alias("new_value"),
    )


def outage_intervals(readings: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Per meter, maximal runs of consecutive readings with zero voltage:
    meter_id, start and end (event times of the run's first and last
    reading) and the number of readings in it.

    Readings with a meter id, a valid event time and a voltage are taken per
    meter in event-time order. Each zero reading belongs to the island keyed
    by how many non-zero readings precede it. That count is taken within
    (meter, hour) chunks and offset by the non-zero counts of earlier chunks,
    so neither a hot meter nor a long outage is gathered into one task, and a
    run that crosses a chunk boundary keeps one key.
    """
    rows = (
        readings.withColumn("event_time", parse_event_time("timestamp"))
        .where(F.col("meter_id").isNotNull() & F.col("event_time").isNotNull() & F.col("voltage").isNotNull())
        .withColumn("_live", (F.col("voltage") != 0).cast("long"))
        .withColumn("_chunk", time_chunk(F.col("event_time"), chunk_seconds))
    )
    in_chunk = (
        Window.partitionBy("meter_id", "_chunk")
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = rows.withColumn("_live_so_far", F.sum("_live").over(in_chunk))
    chunks = rows.groupBy("meter_id", "_chunk").agg(F.sum("_live").alias("_live_in_chunk"))
    earlier = Window.partitionBy("meter_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("_offset", F.coalesce(F.sum("_live_in_chunk").over(earlier), F.lit(0))).select(
        "meter_id", "_chunk", "_offset"
    )
    zeros = local.where(F.col("_live") == 0).join(offsets, ["meter_id", "_chunk"])
    return (
        zeros.withColumn("_island", F.col("_offset") + F.col("_live_so_far"))
        .groupBy("meter_id", "_island")
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            F.count(F.lit(1)).alias("readings"),
        )
        .drop("_island")
    )


def collector_health(readings: DataFrame) -> DataFrame:
    """Per collector folder and UTC hour of arrival, over the deliveries a file
    stream reads: files, rows, rows the window aggregation would lose or
    misgroup (no meter id or no valid time) and rows a file-per-batch stream
    drops as late."""
    rows = replay_rows(readings)
    tagged = rows.select(
        F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1).alias("collector"),
        F.date_trunc("hour", "arrived_at").alias("hour"),
        "source_file",
        (F.col("meter_id").isNull() | F.col("event_time").isNull()).cast("long").alias("_bad"),
        F.col("dropped").cast("long").alias("_late"),
    )
    return tagged.groupBy("collector", "hour").agg(
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("_bad").alias("quarantined_rows"),
        F.sum("_late").alias("late_rows"),
    )
