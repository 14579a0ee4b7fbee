"""Stored registers brought up to date with late readings."""

import random

import pytest
from pyspark.sql import functions as F

from meterlake.operators.energy import cumulative_energy
from meterlake.plans import tables
from meterlake.sources import files
from meterlake.sources.register_store import RegisterStore


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_updates_in_any_order_equal_one_computation(spark, data_root, tmp_path, scale):
    """Readings come in three parts that overlap in time, whatever their arrival."""
    readings, opening = tables.readings(spark, f"{data_root}/{scale}"), tables.energy_registers(spark, f"{data_root}/{scale}")
    store, before = RegisterStore(spark, str(tmp_path)), None
    part = F.pmod(F.xxhash64("source_file"), F.lit(3))
    for n in range(3):
        corrections = store.update(readings.where(part == n), opening)
        now = cumulative_energy(readings.where(part <= n), opening)
        assert rows_of(store.read()) == rows_of(now)
        if before is None:
            assert corrections.isEmpty()
        else:
            keys = ["source_file", "arrived_at", "line_no", "meter_id", "event_time"]
            assert corrections.where("stored_kwh = corrected_kwh").isEmpty()
            corrected = before.exceptAll(corrections.select(*keys, F.col("stored_kwh").alias("total_energy_kwh")))
            corrected = corrected.unionAll(corrections.select(*keys, "corrected_kwh"))
            assert rows_of(corrected) == rows_of(now.where(part < n))
        before = spark.createDataFrame(store.read().collect(), store.read().schema)
    assert store.update(readings.limit(0), opening).isEmpty()


def test_an_update_rewrites_only_the_days_since_its_first_reading(spark, tmp_path):
    pick = random.Random(3)

    def day(n, name):
        rows = [("A", f"2026-03-{n:02}T{pick.randrange(24):02}:00:00Z", float(pick.randrange(-9000, 9000)), name, i) for i in range(20)]
        return spark.createDataFrame(rows, "meter_id string, timestamp string, active_power double, source_file string, line_no int").withColumn("arrived_at", F.lit("2026-03-09").cast("timestamp"))

    store, parts = RegisterStore(spark, str(tmp_path)), [day(1, "a").union(day(2, "b")).union(day(3, "c")), day(3, "d"), day(2, "e")]
    written = []
    for version, part in enumerate(parts, 1):
        store.update(part)
        written.append(len(files.numbers(spark, f"{store.rows}/version={version}", "day=")))
    assert written == [3, 1, 2]
    assert rows_of(store.read()) == rows_of(cumulative_energy(parts[0].union(parts[1]).union(parts[2])))
