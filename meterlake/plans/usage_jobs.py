"""Jobs over the hourly usage of household meters."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.usage import forecast_usage, group_profiles, load_profiles
from meterlake.plans.tables import read_table
from meterlake.session import new_work_dir

#: The first hour to forecast unless another is given.
FORECAST_START = datetime(2026, 2, 23, tzinfo=timezone.utc)


def week_ahead(spark: SparkSession, folder: str, start: datetime = FORECAST_START) -> DataFrame:
    """Each meter's energy per hour in the week from ``start`` on."""
    return forecast_usage(read_table(spark, folder, "hourly_usage"), start)


def similar_customers(spark: SparkSession, folder: str, groups: int = 4) -> DataFrame:
    """Meters grouped by the shape of their day."""
    path = new_work_dir(spark, "load-profiles")
    load_profiles(read_table(spark, folder, "hourly_usage")).write.parquet(path)
    return group_profiles(spark.read.parquet(path), groups)
