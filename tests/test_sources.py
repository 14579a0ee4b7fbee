"""Scans, exports and tables on rows and files the tests build."""

import math
import os
import tempfile
from datetime import datetime

from meterlake.schemas import READING_COLUMNS, READINGS_TABLE_SCHEMA, WINDOW_SCHEMA
from meterlake.sources.export import export_batches_by_label, export_readings_csv, read_exported_readings
from meterlake.sources.windows import read_windows

MOD = datetime(2024, 1, 1, 0, 0, 5)
GOOD = "MTR-00001,2024-01-01T00:00:00+00:00,230.0,5.0,1035.0,100.0,50.0,0.9,5e-05"

# Dirty lines made up for the test, one per case the scan must handle.
LINES = [
    ("/l/raw/a.csv", 1, "﻿meter_id,ts,voltage,current_amp,active_pow,reactive_pow,frequency,power_fact,total_energy_kwh\r"),
    ("/l/raw/a.csv", 2, GOOD + "\r"),
    ("/l/raw/a.csv", 3, "MTR-00002,2024-01-01T00:00:00+00:00\r"),
    ("/l/raw/a.csv", 4, GOOD + ",extra,0"),
    ("/l/raw/a.csv", 5, "MTR-00003,2024-01-01T00:00:00+00:00,ERR,n/a,,1,2,3,4"),
    ("/l/raw/a.csv", 6, "\r"),
    ("/l/raw/a.csv", 7, ",2024-01-01T00:00:00+00:00,1,2,3,4,5,6,7"),
    ("/l/raw/a.csv", 8, '"MTR-00004",2024-01-01T00:00:00Z,1,2,3,4,5,6,7'),
    ("/l/raw/a.csv", 9, " mtr-5 ,2024-01-01 00:00:00,1,2,3,4,5,6,7"),
    ("/l/raw/a.csv", 10, "MTR-00006,2024-01-01T00:00:00+00:00,1,2,3,4,5,6,14366.42EéD5中~|;"),
    ("/l/raw/_b.csv", 2, GOOD),
    ("/l/raw/c.csv", 1, "meter_id,timestamp,voltage,current,active_power,reactive_power,frequency,power_factor,total_energy_kwh"),
]


def lines_frame(spark):
    return spark.createDataFrame([(f, n, t, MOD) for f, n, t in LINES], "file_name string, line_no int, line string, modified_at timestamp")


def test_export_round_trip_is_lossless(spark):
    odd = [
        " MTR-00001", "mtr_01004 ", 'quote"inside', "comma,inside", "non-ASCII ß中é", "x" * 700, None, "MTR-00002",
    ]
    values = [230.0, 5e-05, -1.0, 9999.999, 0.1 + 0.2, 1e-300, None, 1.7976931348623157e308]
    rows = []
    for i in range(300):
        rows.append((odd[i % len(odd)], None if i % 11 == 0 else f"2024-01-01T00:00:{i % 60:02d}+00:00",
                     *[values[(i + k) % len(values)] for k in range(7)], "src", i, MOD))
    df = spark.createDataFrame(rows, READINGS_TABLE_SCHEMA)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export_readings_csv(df.repartition(3), f"{root}/csv", rows_per_file=120)
    files = [f for f in os.listdir(f"{root}/csv") if f.endswith(".csv")]
    for f in files:
        with open(f"{root}/csv/{f}", encoding="utf-8") as h:
            text = h.read()
        assert text.startswith(",".join(READING_COLUMNS) + "\n")
    back = read_exported_readings(spark, f"{root}/csv")
    assert back.count() == 300
    assert all(read_exported_readings(spark, f"{root}/csv/{f}").count() <= 120 for f in files)

    def key(r):
        return tuple("N" if v is None else (repr(v) if isinstance(v, float) else v) for v in r)

    assert sorted(map(key, back.collect())) == sorted(map(key, df.select(*READING_COLUMNS).collect()))
    assert not any(isinstance(v, float) and math.isnan(v) for r in back.collect() for v in r)


def test_export_by_label_writes_one_file_per_second(spark):
    rows = [("M", t, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "s", i, MOD) for i, t in enumerate(
        ["2024-01-01T00:00:00+00:00", "2024-01-01T00:00:00.5Z", "2024-01-01T01:00:00+01:00", "2024-01-01T00:00:01Z", "bad"])]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = export_batches_by_label(spark.createDataFrame(rows, READINGS_TABLE_SCHEMA), f"{root}/up", f"{root}/stage")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("20240101T000000Z", "readings_20240101T000000Z.csv", 3),
        ("20240101T000001Z", "readings_20240101T000001Z.csv", 1),
    ]
    visible = sorted(f for f in os.listdir(f"{root}/up") if not f.startswith("."))
    assert visible == ["readings_20240101T000000Z.csv", "readings_20240101T000001Z.csv"]


def test_window_scan_reads_files_without_reactive_power(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = datetime(2024, 1, 1)
    full = spark.createDataFrame([("A", t, t, 1.0, 2.0, 3.0, 4.0, 5.0)], WINDOW_SCHEMA)
    full.drop("avg_reactive_power").write.parquet(f"{root}/agg", mode="append")
    full.write.parquet(f"{root}/agg", mode="append")
    got = sorted((r.avg_reactive_power is None, r.avg_power_factor) for r in read_windows(spark, f"{root}/agg").collect())
    assert got == [(False, 5.0), (True, 5.0)]


def test_the_stream_reads_files_of_any_age(spark):
    from meterlake.sources.csv_readings import stream_readings

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def deliver(name, stamp):
        with open(f"{root}/.{name}", "w") as out:
            out.write("header\n" + f"{name},2026-03-02T10:15:05Z,1,1,1,1,1,1,1\n")
        os.utime(f"{root}/.{name}", (stamp, stamp))
        os.makedirs(f"{root}/in", exist_ok=True)
        os.rename(f"{root}/.{name}", f"{root}/in/{name}")

    for name, stamp in (("new.csv", 1_790_000_000), ("old.csv", 0)):
        deliver(name, stamp)
        stream_readings(spark, f"{root}/in").writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/state").trigger(availableNow=True).start().awaitTermination()
    assert {r.meter_id for r in spark.read.parquet(f"{root}/out").collect()} == {"new.csv", "old.csv"}
