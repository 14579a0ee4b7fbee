"""Curating, compacting and repairing stored tables."""

import math

import pytest

from meterlake.operators.repair import apply_repairs, window_repairs
from meterlake.operators.replay import emitted_windows
from meterlake.plans import export_jobs, maintenance_jobs, tables
from meterlake.plans.maintenance_jobs import compact, curate, read_clean, read_quarantine, repair
from meterlake.schemas import WINDOW_SCHEMA
from meterlake.sources.versions import newest_version


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_curating_again_adds_no_rows_and_loses_none(spark, data_root, tmp_path):
    readings, root = tables.readings(spark, f"{data_root}/odd"), f"{tmp_path}/curated"
    curate(readings, root)
    clean, bad = read_clean(spark, root), read_quarantine(spark, root)
    last = readings.groupBy("source_file").agg({"arrived_at": "max"}).toDF("source_file", "arrived_at")
    assert clean.count() + bad.count() == readings.join(last, ["source_file", "arrived_at"], "left_semi").distinct().count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} == {"bad_meter", "bad_timestamp"}
    before = rows_of(clean)
    curate(readings.orderBy("voltage"), root)
    assert newest_version(spark, root).endswith("version=2")
    assert rows_of(read_clean(spark, root)) == before


def test_compacting_keeps_values_and_changes_nothing_twice(spark, tmp_path):
    from datetime import datetime

    start, end = datetime(2026, 3, 1, 23, 55), datetime(2026, 3, 2)
    row = ("A", start, end, -0.0, 0.1, None, None, 0.9)
    other = ("A", start, end, 5.0, 0.1, None, None, 0.9)
    once = compact(spark.createDataFrame([row, row, other], WINDOW_SCHEMA), f"{tmp_path}/w")
    assert once.count() == 2
    assert [math.copysign(1, r.avg_voltage) for r in once.where("avg_voltage = 0").collect()] == [-1]
    assert rows_of(compact(once, f"{tmp_path}/w")) == rows_of(once)


def test_repairing_twice_finds_nothing(spark, data_root, tmp_path):
    readings, root = tables.readings(spark, f"{data_root}/sf0.001"), f"{tmp_path}/repair"
    first = repair(readings, emitted_windows(readings, exact_decimals=3), root)
    assert first.count() > 0
    mended = spark.read.parquet(newest_version(spark, f"{root}/windows"))
    assert repair(readings, mended, root).count() == 0


def test_repairs_turn_the_stored_windows_into_the_current_ones(spark):
    from datetime import datetime

    def windows(*rows):
        return spark.createDataFrame([(m, datetime(2026, 3, 2, h), datetime(2026, 3, 2, h, 5), v, None, None, None, None) for m, h, v in rows], WINDOW_SCHEMA)

    stored, current = windows((None, 1, 1.0), ("A", 1, 2.0), ("B", 1, 3.0)), windows((None, 1, 5.0), ("A", 1, 2.0), (None, 2, 4.0))
    repairs = window_repairs(stored, current)
    assert {(r.meter_id, r.window_start.hour, r.action) for r in repairs.collect()} == {(None, 1, "update"), ("B", 1, "delete"), (None, 2, "insert")}
    assert rows_of(apply_repairs(stored, repairs)) == rows_of(current)


@pytest.mark.parametrize("job", [maintenance_jobs.curated_readings, maintenance_jobs.compacted_windows, maintenance_jobs.repaired_windows, export_jobs.export_by_label])
def test_empty_tables_give_no_rows(spark, data_root, tmp_path, job):
    for name in ("meter_readings", "window_history"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).isEmpty()
