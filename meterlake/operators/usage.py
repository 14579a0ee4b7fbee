"""Hourly usage of meters: forecasts for supply planning, and groups of meters
whose days have the same shape."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WEEK_HOURS = 168


def _known_energy() -> Column:
    """The hour's energy; a value that is no finite number is unknown."""
    energy = F.col("energy_kwh")
    return F.when(~F.isnan(energy) & (F.abs(energy) < float("inf")), energy)


def _weekend(time: Column) -> Column:
    return F.dayofweek(time).isin(1, 7)


def forecast_usage(usage: DataFrame, start: datetime, hours: int = _WEEK_HOURS, history: timedelta = timedelta(weeks=8)) -> DataFrame:
    """Rows (meter_id, hour_start, forecast_kwh) for the ``hours`` from ``start``
    on, for every meter with a known value before it. Later values play no part.

    An hour is forecast by the median of the same UTC hour on working days, or on
    weekends, within ``history``. A meter without such values gets its median for
    that hour of any day, and without these the mean of its other hours' medians.
    """
    known = usage.withColumn("energy_kwh", _known_energy()).where((F.col("hour_start") < F.lit(start)) & F.col("energy_kwh").isNotNull())
    recent, weekend = F.col("hour_start") >= F.lit(start - history), _weekend(F.col("hour_start"))
    by_hour = known.groupBy("meter_id", F.hour("hour_start").alias("hour")).agg(
        F.median(F.when(recent & ~weekend, F.col("energy_kwh"))).alias("working_day"),
        F.median(F.when(recent & weekend, F.col("energy_kwh"))).alias("weekend"),
        F.median("energy_kwh").alias("any_day"),
    )
    levels = F.map_from_entries(F.collect_list(F.struct("hour", F.struct("working_day", "weekend", "any_day"))))
    meters = by_hour.groupBy("meter_id").agg(levels.alias("levels"), F.avg("any_day").alias("usual"))
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(hours=hours - 1)), F.expr("interval 1 hour")))
    rows = meters.select("*", ahead.alias("hour_start")).withColumn("level", F.try_element_at("levels", F.hour("hour_start")))
    day = F.when(_weekend(F.col("hour_start")), F.col("level.weekend")).otherwise(F.col("level.working_day"))
    return rows.select("meter_id", "hour_start", F.coalesce(day, "level.any_day", "usual").alias("forecast_kwh"))


def load_profiles(usage: DataFrame) -> DataFrame:
    """Each meter's ``profile``: its mean energy in every UTC hour of the day,
    divided by the mean of these 24. Meters without a value for some hour, or
    with a mean that isn't positive, are left out."""
    by_hour = usage.groupBy("meter_id", F.hour("hour_start").alias("hour")).agg(F.avg(_known_energy()).alias("mean")).where("mean is not null")
    days = by_hour.groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias("means"), F.avg("mean").alias("level"))
    return days.where("size(means) = 24 and level > 0").select("meter_id", F.expr("transform(means, mean -> mean / level)").alias("profile"))


def group_profiles(profiles: DataFrame, groups: int = 4, starts: int = 12) -> DataFrame:
    """Rows (meter_id, group_id, distance): the meters in at most ``groups`` (two
    or more) groups of similar profiles, and how far each is from its group's mean.

    K-means runs from ``starts`` different beginnings until no meter changes its
    group; the result with the smallest sum of squared distances counts.
    ``profiles`` is read once per round, so hand over a stored table.
    """
    points = profiles.select("meter_id", "profile", array_to_vector("profile").alias("features"))
    if points.isEmpty():
        return profiles.selectExpr("meter_id", "0 as group_id", "0D as distance")
    fits = (KMeans(k=groups, seed=seed, tol=1e-9, maxIter=300).fit(points) for seed in range(starts))
    best = min(fits, key=lambda model: model.summary.trainingCost)
    grouped = best.transform(points).select("meter_id", "profile", F.col("prediction").alias("group_id"))
    means = grouped.select("group_id", F.posexplode("profile").alias("hour", "x")).groupBy("group_id", "hour").agg(F.avg("x").alias("x"))
    centres = means.groupBy("group_id").agg(F.sort_array(F.collect_list(F.struct("hour", "x")))["x"].alias("centre"))
    squares = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    return grouped.join(F.broadcast(centres), "group_id").select("meter_id", "group_id", F.sqrt(squares).alias("distance"))
