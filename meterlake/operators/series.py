"""Dashboard series over the aggregate table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.schemas import PANEL_METRICS

PREVIEW_ROWS = 20


def metric_series(windows: DataFrame, metric: str) -> DataFrame:
    """``(time, meter_id, metric)`` for every stored window, ordered for
    plotting by time and then meter_id (NULL meter last). No filter, no limit."""
    return windows.select(
        F.col("window_start").alias("time"), F.col("meter_id"), F.col(metric)
    ).orderBy(F.col("time").asc_nulls_last(), F.col("meter_id").asc_nulls_last())


def long_series(windows: DataFrame, metrics=PANEL_METRICS) -> DataFrame:
    """All panels in one long table: one ``(time, meter_id, metric, value)``
    row per stored window and metric; NULL values stay."""
    return (
        windows.select(F.col("window_start").alias("time"), "meter_id", *metrics)
        .unpivot(["time", "meter_id"], list(metrics), "metric", "value")
    )


def overview_series(windows: DataFrame, metric: str, slice_seconds: int = 7200, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """``(time, meter_id, metric)`` for long ranges: of each meter and slice of time
    only the first, last, lowest and highest stored value, at most four points
    that keep the curve's visible shape.

    Slices are half-open and aligned to the epoch. ``start`` (inclusive) and
    ``end`` (exclusive) are compared with ``window_start`` itself, and with the
    ``day`` of tables stored by day, so that only the days asked for are read.
    NULL values are no points, and a point stored twice is there once. Ordered by
    time, meter_id (NULL last) and value.
    """
    by_day = "day" in windows.columns
    if start is not None:
        windows = windows.where(F.col("window_start") >= start)
        windows = windows.where(F.col("day") >= F.to_date(F.lit(start))) if by_day else windows
    if end is not None:
        windows = windows.where(F.col("window_start") < end)
        windows = windows.where(F.col("day") <= F.to_date(F.lit(end))) if by_day else windows
    time, value = F.col("window_start"), F.col(metric)
    orders = {
        "first": F.struct(time.alias("a"), value.alias("b")),
        "last": F.struct(-F.unix_micros(time).alias("a"), -value.alias("b")),
        "lowest": F.struct(value.alias("a"), time.alias("b")),
        "highest": F.struct(-value.alias("a"), time.alias("b")),
    }
    points = [F.min_by(F.struct(time.alias("time"), value.alias(metric)), order).alias(name) for name, order in orders.items()]
    part = F.floor(F.unix_micros(time) / (slice_seconds * 1_000_000))
    kept = windows.where(value.isNotNull()).groupBy("meter_id", part.alias("_slice")).agg(*points)
    point = F.explode(F.array_distinct(F.array(*orders))).alias("point")
    return kept.select("meter_id", point).select("point.time", "meter_id", f"point.{metric}").orderBy("time", F.col("meter_id").asc_nulls_last(), metric)


def preview(df: DataFrame, n: int = PREVIEW_ROWS, order_by=None) -> DataFrame:
    """Any ``n`` rows, all columns, as an operator's quick look at a table.

    With ``order_by`` (column names) the first ``n`` rows in that order are
    returned instead; Spark then keeps only a top-``n`` per task before
    merging, so the table is never sorted whole.
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)
