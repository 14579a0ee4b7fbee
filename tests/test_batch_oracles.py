"""Batch jobs against independent DuckDB statements of what they return."""

import pytest

from meterlake.plans import (
    readings_jobs,
    expected_sql,
    window_jobs,
)
from tests.compare import assert_same, duck

ORDERED = [
    (readings_jobs.voltage_series_from_readings, expected_sql.VOLTAGE_SERIES_FROM_READINGS_SQL),
    (window_jobs.voltage_panel, expected_sql.VOLTAGE_PANEL_SQL),
    (window_jobs.power_factor_panel, expected_sql.POWER_FACTOR_PANEL_SQL),
    (window_jobs.current_panel, expected_sql.CURRENT_PANEL_SQL),
    (window_jobs.active_power_panel, expected_sql.ACTIVE_POWER_PANEL_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_order(spark, data_root, job, sql, scale):
    """Series come back sorted by time, then meter_id with NULL last; rows tied
    on both may come in any order, so compare the sort keys in order and the
    whole rows as a multiset."""
    folder = f"{data_root}/{scale}"
    got = job(spark, folder)
    exp = duck(sql, folder)
    got_keys = got.select("time", "meter_id").toPandas()
    exp_keys = exp[["time", "meter_id"]].copy()
    exp_keys["time"] = exp_keys["time"].dt.tz_convert("UTC").dt.tz_localize(None)
    assert got_keys["time"].astype("datetime64[us]").tolist() == exp_keys["time"].astype("datetime64[us]").tolist()
    assert got_keys["meter_id"].tolist() == exp_keys["meter_id"].tolist()
    assert_same(got, exp, ("time", "meter_id"))
