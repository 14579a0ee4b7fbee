"""Percentiles from stored summaries, panels of long ranges and reporting sessions."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meterlake.operators.percentiles import POWER_QUALITY, voltage_percentiles, voltage_summaries
from meterlake.operators.series import overview_series
from meterlake.operators.window_averages import with_event_time
from meterlake.plans import tables


@pytest.mark.parametrize("unit", ["hour", "day"])
def test_percentiles_are_within_two_hundredths_of_the_readings(spark, data_root, unit):
    """The feeder meter has thousands of readings a day, others a few."""
    readings = tables.readings(spark, f"{data_root}/sf0.01")
    found = voltage_percentiles(voltage_summaries(readings), unit)
    values = with_event_time(readings).where("event_time is not null and voltage is not null")
    exact = values.groupBy(F.col("meter_id").alias("m"), F.date_trunc(unit, "event_time").alias("t")).agg(F.collect_list("voltage").alias("all"))
    pairs = found.join(exact, F.expr(f"m <=> meter_id and t = {unit}_start")).collect()
    assert len(pairs) == found.count() == exact.count()
    for row in pairs:
        assert row.readings == len(row.all)
        for name, share in POWER_QUALITY.items():
            value = row[name]
            assert value in row.all
            assert sum(v < value for v in row.all) <= (share + 0.02) * len(row.all)
            assert sum(v <= value for v in row.all) >= (share - 0.02) * len(row.all)


def test_a_summary_stays_small(spark):
    rows = spark.range(300_000).selectExpr("'A' as meter_id", "'2026-03-02T10:00:00Z' as timestamp", "rand(1) * 10 as voltage")
    assert voltage_summaries(rows).select(F.max(F.length("summary"))).first()[0] < 20_000


def test_a_panel_of_some_days_reads_only_those(spark, data_root, tmp_path):
    windows = tables.window_history(spark, f"{data_root}/sf0.001")
    windows.withColumn("day", F.to_date("window_start")).write.partitionBy("day").parquet(f"{tmp_path}/w")
    stored = spark.read.parquet(f"{tmp_path}/w")
    start, end = (datetime(2026, 2, d, tzinfo=timezone.utc) for d in (25, 27))
    panel = overview_series(stored, "avg_voltage", start=start, end=end)
    inside = windows.where((F.col("window_start") >= start) & (F.col("window_start") < end))
    assert panel.collect() == overview_series(inside, "avg_voltage").collect() != []
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
