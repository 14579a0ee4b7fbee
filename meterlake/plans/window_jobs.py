"""Dashboard jobs over the stored aggregate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.series import long_series, metric_series, overview_series, preview
from meterlake.plans import tables


def voltage_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Average voltage per meter over time, ordered for plotting."""
    return metric_series(tables.window_history(spark, folder), "avg_voltage")


def power_factor_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Average power factor per meter over time, ordered for plotting."""
    return metric_series(tables.window_history(spark, folder), "avg_power_factor")


def current_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Average current per meter over time, ordered for plotting."""
    return metric_series(tables.window_history(spark, folder), "avg_current")


def active_power_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Average active power per meter over time, ordered for plotting."""
    return metric_series(tables.window_history(spark, folder), "avg_active_power")


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """All four panels in one long table, for one dashboard refresh."""
    return long_series(tables.window_history(spark, folder))


def windows_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 20 stored window aggregates with all columns."""
    return preview(tables.window_history(spark, folder))


def voltage_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Average voltage per meter over the whole history, in few points."""
    return overview_series(tables.window_history(spark, folder), "avg_voltage")
