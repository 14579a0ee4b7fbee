"""Replaying a one-file-per-micro-batch stream as one batch job.

A file stream that takes one delivered file per micro-batch judges lateness
against a watermark that only moves between batches: before batch k it is the
greatest event time of batches 1..k-1 minus the allowed lateness, and a row of
batch k is dropped when the end of its window is at or before it. Given a
readings table with each row's source_file and arrived_at, this module
computes the same outcome with joins and aggregates, so the analysis scales
with the data instead of with the number of files: which rows are dropped,
which windows are emitted and which stay open when the stream stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.energy import time_chunk
from meterlake.operators.window_averages import FIVE_MINUTES, window_averages, with_event_time
from meterlake.schemas import WINDOW_METRICS

DEFAULT_LATENESS_SECONDS = 300
DEFAULT_CHUNK_SECONDS = 3600


def _seconds(n: int):
    return F.expr(f"INTERVAL {int(n)} SECONDS")


def delivered_rows(readings: DataFrame) -> DataFrame:
    """Rows of the first delivery of each source_file, with ``event_time``.

    A delivery is a distinct (source_file, arrived_at); a later delivery of a
    source_file already taken is ignored, as a file stream ignores re-uploads.
    """
    firsts = readings.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    return with_event_time(readings.join(firsts, ["source_file", "arrived_at"], "left_semi"))


def delivery_watermarks(
    rows: DataFrame,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per delivery: source_file, arrived_at, max_event_time and
    ``watermark``, the watermark in force while its batch runs (NULL for the
    first batch and while no event time has been seen).

    Deliveries are ordered by (arrived_at, source_file). The running maximum
    is taken in two levels, within hours of arrival and then across hours, so
    no single task sees every delivery.
    """
    deliveries = rows.groupBy("source_file", "arrived_at").agg(
        F.max("event_time").alias("max_event_time")
    )
    deliveries = deliveries.withColumn("_chunk", time_chunk(F.col("arrived_at"), chunk_seconds))
    in_chunk = (
        Window.partitionBy("_chunk")
        .orderBy("arrived_at", "source_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deliveries = deliveries.withColumn("_local_prev", F.max("max_event_time").over(in_chunk))
    chunk_max = deliveries.groupBy("_chunk").agg(F.max("max_event_time").alias("_chunk_max"))
    across = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = chunk_max.withColumn("_before", F.max("_chunk_max").over(across)).select(
        "_chunk", "_before"
    )
    seen = F.greatest(F.col("_local_prev"), F.col("_before"))
    return (
        deliveries.join(chunk_max, "_chunk")
        .withColumn("watermark", seen - _seconds(lateness_seconds))
        .select("source_file", "arrived_at", "max_event_time", "watermark")
    )


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as '5 minutes' or '1 hour'."""
    amount, unit = duration.split()
    return int(amount) * _UNIT_SECONDS[unit.lower().rstrip("s")]


def _with_windows(rows: DataFrame, duration: str) -> DataFrame:
    """Add the end of each row's epoch-aligned window (NULL without a time).
    Computed arithmetically: ``F.window`` would also drop rows without one."""
    us = duration_seconds(duration) * 1_000_000
    start = F.floor(F.unix_micros("event_time") / F.lit(us)).cast("long") * F.lit(us)
    return rows.withColumn("_window_end", F.timestamp_micros(start + F.lit(us)))


def _replay(readings: DataFrame, duration: str, lateness_seconds: int) -> tuple[DataFrame, DataFrame]:
    rows = delivered_rows(readings)
    marks = delivery_watermarks(rows, lateness_seconds)
    joined = _with_windows(
        rows.join(marks.select("source_file", "arrived_at", "watermark"), ["source_file", "arrived_at"]),
        duration,
    )
    flagged = joined.withColumn(
        "dropped",
        F.coalesce(
            F.col("event_time").isNotNull() & (F.col("_window_end") <= F.col("watermark")),
            F.lit(False),
        ),
    )
    return flagged, marks


def replay_rows(
    readings: DataFrame,
    duration: str = FIVE_MINUTES,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> DataFrame:
    """Every delivered row with ``event_time``, its batch's ``watermark`` and
    ``dropped``: true when its window had closed before its batch ran."""
    return _replay(readings, duration, lateness_seconds)[0]


def final_watermark(marks: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """One row: the watermark after the last batch (NULL if no event time),
    from the per-delivery table of ``delivery_watermarks``."""
    return marks.agg(
        (F.max("max_event_time") - _seconds(lateness_seconds)).alias("final_watermark")
    )


def dropped_late_rows(
    readings: DataFrame,
    duration: str = FIVE_MINUTES,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> DataFrame:
    """Per delivery with drops: source_file, arrived_at, dropped_rows."""
    rows = replay_rows(readings, duration, lateness_seconds)
    return (
        rows.where("dropped")
        .groupBy("source_file", "arrived_at")
        .agg(F.count(F.lit(1)).alias("dropped_rows"))
    )


def _kept_windows(readings, duration, lateness_seconds, metrics, emitted: bool, exact_decimals: int | None = None) -> DataFrame:
    rows, marks = _replay(readings, duration, lateness_seconds)
    kept = rows.where(~F.col("dropped")).drop("_window_end", "watermark", "dropped")
    windows = window_averages(kept, duration, metrics, exact_decimals=exact_decimals)
    final = final_watermark(marks, lateness_seconds).scalar()
    cond = F.col("window_end") <= final
    if not emitted:
        cond = ~F.coalesce(cond, F.lit(False))
    return windows.where(cond)


def emitted_windows(
    readings: DataFrame,
    duration: str = FIVE_MINUTES,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    metrics=WINDOW_METRICS,
    exact_decimals: int | None = None,
) -> DataFrame:
    """The windows the stream's append sink holds when the input is exhausted.
    ``exact_decimals`` is that of ``window_averages``."""
    return _kept_windows(readings, duration, lateness_seconds, metrics, emitted=True, exact_decimals=exact_decimals)


def pending_windows(
    readings: DataFrame,
    duration: str = FIVE_MINUTES,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    metrics=WINDOW_METRICS,
) -> DataFrame:
    """The windows still open in the stream's state when it stops: groups with
    kept rows whose end is after the final watermark."""
    return _kept_windows(readings, duration, lateness_seconds, metrics, emitted=False)
