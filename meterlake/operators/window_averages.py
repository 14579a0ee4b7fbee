"""Per-meter averages over event-time windows, for batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.timestamps import parse_event_time
from meterlake.schemas import WINDOW_METRICS

FIVE_MINUTES = "5 minutes"


def with_event_time(df: DataFrame, column: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add the instant the ISO-8601 text denotes, keeping the text.

    Invalid or missing text gives NULL, so such rows count in no window.
    """
    return df.withColumn(name, parse_event_time(column))


def exact_mean(column: str, decimals: int) -> Column:
    """Mean of a column whose values have at most ``decimals`` decimals,
    summed as exact integers and divided once, so the result does not depend
    on how rows are split over tasks. NULLs are ignored; no values give NULL."""
    scale = 10**decimals
    units = F.round(F.col(column) * F.lit(scale)).cast("long")
    return F.try_divide(F.sum(units).cast("double"), F.count(units) * F.lit(float(scale)))


def window_averages(
    df: DataFrame,
    duration: str = FIVE_MINUTES,
    metrics=WINDOW_METRICS,
    event_time: str = "event_time",
    exact_decimals: int | None = None,
) -> DataFrame:
    """Mean of each metric per (meter_id, window) that has at least one row.

    Windows are half-open and aligned to the epoch. ``meter_id`` is compared
    exactly and NULL is a group of its own. Each mean ignores NULL values and
    is NULL when the group has none. Works on batch and streaming input (add a
    watermark on ``event_time`` first for a stream). The aggregation is
    algebraic, so Spark combines partial sums before the shuffle and a hot
    meter costs no more than any other. ``exact_decimals`` switches to
    ``exact_mean`` for inputs stored with that many decimals.
    """
    if event_time not in df.columns:
        df = with_event_time(df, name=event_time)
    return (
        df.where(F.col(event_time).isNotNull())
        .groupBy(F.window(event_time, duration).alias("window"), F.col("meter_id"))
        .agg(*[
            (F.avg(source) if exact_decimals is None else exact_mean(source, exact_decimals)).alias(name)
            for name, source in metrics
        ])
        .select(
            "meter_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *[name for name, _ in metrics],
        )
    )
