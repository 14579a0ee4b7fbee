"""Forecasts and groups of hourly usage against brute force."""

import itertools
import statistics
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from meterlake.operators.usage import forecast_usage, group_profiles, load_profiles
from meterlake.plans import tables, usage_jobs

MONDAY = datetime(2026, 2, 23, tzinfo=timezone.utc)
SCHEMA = "meter_id string, hour_start timestamp, energy_kwh double"


def hours(rows):
    return {(r.meter_id, r.hour_start.astimezone(timezone.utc)): r.forecast_kwh for r in rows}


def test_forecast_takes_medians_of_like_days_and_no_later_value(spark):
    rows = []
    for day in range(-14, 3):
        for hour in range(24):
            time = MONDAY + timedelta(days=day, hours=hour)
            rows.append(("A", time, 1e6 if day >= 0 else float(day * day + hour)))
    rows += [("B", MONDAY - timedelta(hours=1), 5.0), ("B", MONDAY - timedelta(hours=2), 7.0), ("B", MONDAY - timedelta(hours=3), None)]
    rows += [("late", MONDAY, 1.0), ("unknown", MONDAY - timedelta(days=1), None), ("old", MONDAY - timedelta(days=400), 3.0)]
    found = hours(forecast_usage(spark.createDataFrame(rows, SCHEMA), MONDAY).collect())
    assert len(found) == 3 * 168 and {meter for meter, _ in found} == {"A", "B", "old"}
    for ahead in range(168):
        time = MONDAY + timedelta(hours=ahead)
        like = [v for m, t, v in rows if m == "A" and t < MONDAY and t.hour == time.hour and (t.weekday() > 4) == (time.weekday() > 4)]
        assert found["A", time] == statistics.median(like)
        assert found["B", time] == {23: 5.0, 22: 7.0}.get(time.hour, 6.0)
        assert found["old", time] == 3.0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_repeating_the_last_week(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = hours(usage_jobs.week_ahead(spark, folder).collect())
    real = {(r.meter_id, r.hour_start.astimezone(timezone.utc)): r.energy_kwh for r in tables.read_table(spark, folder, "hourly_usage").collect()}
    week, errors = timedelta(days=7), []
    for (meter, time), forecast in found.items():
        now, before = real.get((meter, time)), real.get((meter, time - week))
        if now is not None and before is not None:
            errors.append((abs(forecast - now), abs(before - now)))
    ours, repeated = (statistics.median(column) for column in zip(*errors))
    assert ours <= 0.8 * repeated


def cost(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in set(groups))


def test_groups_are_as_good_as_the_best_of_all_groupings(spark):
    pick = np.random.default_rng(3)
    rows = [(f"M{m}", MONDAY + timedelta(hours=h), float(v)) for m in range(8) for h, v in enumerate(pick.uniform(0.1, 2, 24) * (m + 1))]
    rows += [("zero", MONDAY + timedelta(hours=h), 0.0) for h in range(24)] + [("part", MONDAY, 1.0)]
    profiles = load_profiles(spark.createDataFrame(rows, SCHEMA)).cache()
    assert profiles.count() == 8
    points = {r.meter_id: np.array(r.profile) for r in profiles.collect()}
    for x in points.values():
        assert x.mean() == pytest.approx(1)
    found = group_profiles(profiles, groups=3).collect()
    matrix = np.array([points[r.meter_id] for r in found])
    best = min(cost(matrix, np.array((0, *rest))) for rest in itertools.product(range(3), repeat=7))
    assert sum(r.distance**2 for r in found) == pytest.approx(cost(matrix, np.array([r.group_id for r in found])))
    assert sum(r.distance**2 for r in found) <= 1.1 * best
    assert group_profiles(profiles.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_no_meter_is_nearer_to_another_group(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    points = {r.meter_id: np.array(r.profile) for r in load_profiles(tables.read_table(spark, folder, "hourly_usage")).collect()}
    found = usage_jobs.similar_customers(spark, folder).collect()
    assert len(found) == len(points) and len({r.group_id for r in found}) <= 4
    means = {g: np.mean([points[r.meter_id] for r in found if r.group_id == g], 0) for g in {r.group_id for r in found}}
    for r in found:
        assert r.distance == pytest.approx(np.linalg.norm(points[r.meter_id] - means[r.group_id]))
        assert r.distance <= min(np.linalg.norm(points[r.meter_id] - m) for m in means.values()) + 1e-6
