"""Physical plans: pruned scans, one shuffle per aggregation, no Python on
the executors, filters at the scan."""

import pytest
from pyspark.sql import functions as F

from meterlake.plans import energy_jobs, readings_jobs, replay_jobs, window_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scan_schema(text):
    return [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(autouse=True)
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_window_averages_prune_columns_and_shuffle_once(spark, sf001):
    text = plan(readings_jobs.five_minute_averages(spark, sf001))
    read = " ".join(scan_schema(text))
    for unused in ("frequency", "total_energy_kwh", "source_file", "arrived_at", "line_no"):
        assert unused not in read
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in text
    assert not any(n in text for n in PYTHON_NODES)


def test_panel_reads_three_columns(spark, sf001):
    text = plan(window_jobs.voltage_panel(spark, sf001))
    read = " ".join(scan_schema(text))
    assert "avg_voltage" in read and "avg_current" not in read and "avg_power_factor" not in read
    assert "rangepartitioning" in text


def test_caller_filters_reach_the_scan(spark, sf001):
    df = window_jobs.voltage_panel(spark, sf001).where(F.col("meter_id") == "MTR-00001")
    assert "PushedFilters: [IsNotNull(meter_id), EqualTo(meter_id,MTR-00001)]" in plan(df)


@pytest.mark.parametrize("job", [
    energy_jobs.register_resumed, energy_jobs.closing_snapshot,
    replay_jobs.late_rows_per_delivery, readings_jobs.first_deliveries,
])
def test_no_python_on_executors(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES)


def test_register_windows_partition_by_meter_and_chunk(spark, sf001):
    text = plan(energy_jobs.register_resumed(spark, sf001))
    assert "hashpartitioning(meter_id" in text
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning(meter_id" in line]
    assert any("_chunk" in line for line in exchanges)
