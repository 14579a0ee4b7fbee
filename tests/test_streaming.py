"""The streaming jobs on files the tests write, one delivery at a time."""

import os
import tempfile
from datetime import datetime

from meterlake.schemas import READINGS_TABLE_SCHEMA
from meterlake.sources.windows import read_windows
from meterlake.streaming.energy_stream import latest_snapshot, read_register_rows, start_energy_stream
from meterlake.sources.csv_readings import stream_readings_table
from meterlake.streaming.window_job import await_done, start_window_job

HEADER = "meter_id,timestamp,voltage,current,active_power,reactive_power,frequency,power_factor,total_energy_kwh"


def drop_file(folder, name, rows):
    """Write a CSV file elsewhere, then move it in whole, as collectors must."""
    tmp = os.path.join(os.path.dirname(folder), "." + name)
    with open(tmp, "w", newline="") as f:
        f.write(HEADER + "\r\n")
        for meter, ts, volts in rows:
            f.write(f"{meter},2024-01-01T{ts}+00:00,{volts},1.0,1.0,1.0,50.0,0.9,0.0\r\n")
    os.rename(tmp, os.path.join(folder, name))


def run_once(spark, watched, sink, checkpoint):
    query = start_window_job(spark, watched, sink, checkpoint, available_now=True, state_partitions=2)
    await_done(query, 600)
    return query


def emitted(spark, sink):
    if not os.path.exists(sink):
        return set()
    return {(r.meter_id, r.window_start.strftime("%H:%M"), r.avg_voltage) for r in read_windows(spark, sink).collect()}


def test_watermark_late_rows_and_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched, sink, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    os.makedirs(watched)
    steps = [
        ([("A", "00:00:00", 230), ("A", "00:00:00", 232), ("A", "00:04:59.999999", 234), ("B", "00:05:00", 220)], set()),
        ([("A", "00:09:59", 228)], set()),
        ([("A", "00:01:00", 236), ("B", "00:10:00", 222)], {("A", "00:00", 233.0)}),
        ([("A", "00:02:00", 998)], set()),
        ([("B", "00:20:00", 225)], {("A", "00:05", 228.0), ("B", "00:05", 220.0), ("B", "00:10", 222.0)}),
    ]
    seen = set()
    for i, (rows, new) in enumerate(steps):
        drop_file(watched, f"readings_{i}.csv", rows)
        query = run_once(spark, watched, sink, ck)
        now = emitted(spark, sink)
        assert now - seen == new, (i, now - seen)
        seen = now
        if i == 3:
            dropped = sum(p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in query.recentProgress)
            assert dropped == 1
    # A file rewritten under a name already read is not read again.
    drop_file(watched, "readings_0.csv", [("A", "00:30:00", 1)])
    run_once(spark, watched, sink, ck)
    assert emitted(spark, sink) == seen


def test_all_files_in_one_batch_count_the_late_row(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched = f"{root}/in"
    os.makedirs(watched)
    files = [
        [("A", "00:00:00", 230), ("A", "00:00:00", 232), ("A", "00:04:59.999999", 234), ("B", "00:05:00", 220)],
        [("A", "00:09:59", 228)],
        [("A", "00:01:00", 236), ("B", "00:10:00", 222)],
        [("A", "00:02:00", 998)],
        [("B", "00:20:00", 225)],
    ]
    for i, rows in enumerate(files):
        drop_file(watched, f"readings_{i}.csv", rows)
    run_once(spark, watched, f"{root}/out", f"{root}/ck")
    got = emitted(spark, f"{root}/out")
    assert ("A", "00:00", 386.0) in got and ("B", "00:20", 225.0) not in got


def write_delivery(spark, folder, rows, name):
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, READINGS_TABLE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(stage + "/d")
    part = [f for f in os.listdir(stage + "/d") if f.endswith(".parquet")][0]
    os.rename(f"{stage}/d/{part}", f"{folder}/{name}.parquet")


def test_energy_stream_carries_registers_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched = f"{root}/in"
    os.makedirs(watched)
    opening = spark.createDataFrame([("M2", 1.5), ("M9", 7.0)], "meter_id string, total_energy_kwh double")

    def r(meter, power, line, src, arrived):
        return (meter, "2024-01-01T00:00:00Z", 230.0, 5.0, power, 1.0, 50.0, 0.9, None, src, line, arrived)

    day1 = [r("M1", 1080.0, 2, "f1", datetime(2024, 1, 1, 1)), r("M1", -3600.0, 3, "f1", datetime(2024, 1, 1, 1)),
            r("M2", 360.0, 2, "f2", datetime(2024, 1, 1, 2)), r(None, 5.0, 3, "f2", datetime(2024, 1, 1, 2))]
    day2 = [r("M1", 720.0, 2, "f3", datetime(2024, 1, 2, 1)), r("M2", None, 3, "f3", datetime(2024, 1, 2, 1))]

    def run():
        q = start_energy_stream(stream_readings_table(spark, watched), f"{root}/out", f"{root}/ck", opening, available_now=True)
        await_done(q, 600)

    write_delivery(spark, watched, day1, "day1")
    run()
    write_delivery(spark, watched, day2, "day2")
    run()
    rows = sorted((x.source_file, x.line_no, x.meter_id, x.total_energy_kwh) for x in read_register_rows(spark, f"{root}/out").collect())
    assert rows == [("f1", 2, "M1", 0.0003), ("f1", 3, "M1", 0.0), ("f2", 2, "M2", 1.5001),
                    ("f3", 2, "M1", 0.0002), ("f3", 3, "M2", 1.5001)]
    snap = {x.meter_id: x.total_energy_kwh for x in latest_snapshot(spark, f"{root}/ck").collect()}
    assert snap == {"M1": 0.0002, "M2": 1.5001, "M9": 7.0}


def test_one_file_per_batch_in_a_single_run(spark):
    """Files taken one per micro-batch in one run give the same result as one
    run per file: the late row is judged against all earlier batches."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched = f"{root}/in"
    os.makedirs(watched)
    files = [
        [("A", "00:00:00", 230), ("A", "00:00:00", 232), ("A", "00:04:59.999999", 234), ("B", "00:05:00", 220)],
        [("A", "00:09:59", 228)],
        [("A", "00:01:00", 236), ("B", "00:10:00", 222)],
        [("A", "00:02:00", 998)],
        [("B", "00:20:00", 225)],
    ]
    for i, rows in enumerate(files):
        drop_file(watched, f"readings_{i}.csv", rows)
        os.utime(f"{watched}/readings_{i}.csv", (1_700_000_000 + i, 1_700_000_000 + i))
    query = start_window_job(spark, watched, f"{root}/out", f"{root}/ck", available_now=True,
                             max_files_per_trigger=1, state_partitions=2)
    await_done(query, 600)
    assert emitted(spark, f"{root}/out") == {
        ("A", "00:00", 233.0), ("A", "00:05", 228.0), ("B", "00:05", 220.0), ("B", "00:10", 222.0)
    }
    dropped = [p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in query.recentProgress]
    assert sum(dropped) == 1


def test_entry_arguments():
    import pytest

    from meterlake.streaming.cli import parse_args

    args = parse_args(["in", "out", "--checkpoint", "ck"])
    assert (args.input_path, args.output_path, args.checkpoint) == ("in", "out", "ck")
    assert args.trigger_interval == "30 seconds" and not args.available_now and args.source == "csv"
    with pytest.raises(SystemExit):
        parse_args(["in", "out"])


def test_energy_stream_continues_registers_batch_by_batch(spark):
    """One delivery per batch: registers continue exactly, also after a restart."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched = f"{root}/in"
    os.makedirs(watched)
    opening = spark.createDataFrame([("M1", 0.001), ("M3", 5.0)], "meter_id string, total_energy_kwh double")
    powers = {1: [("M1", 3600.0), ("M2", 720.0)], 2: [("M1", -7200.0)], 3: [("M2", 360.0), ("M1", 1080.0)],
              4: [("M2", -360.0), ("M1", 3600.0)], 5: [("M4", 36.0)]}

    def r(meter, power, line, k):
        return (meter, "2024-01-01T00:00:00Z", 230.0, 5.0, power, 1.0, 50.0, 0.9, None, f"f{k}", line,
                datetime(2024, 1, 1, k))

    def run():
        q = start_energy_stream(stream_readings_table(spark, watched, max_files_per_trigger=1), f"{root}/out",
                                f"{root}/ck", opening, available_now=True)
        await_done(q, 600)

    for k in (1, 2, 3):
        write_delivery(spark, watched, [r(m, p, i + 2, k) for i, (m, p) in enumerate(powers[k])], f"d{k}")
        os.utime(f"{watched}/d{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    run()
    for k in (4, 5):
        write_delivery(spark, watched, [r(m, p, i + 2, k) for i, (m, p) in enumerate(powers[k])], f"d{k}")
        os.utime(f"{watched}/d{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    run()
    reg = {"M1": 1000, "M3": 5_000_000}
    expected = set()
    for k in sorted(powers):
        for i, (m, p) in enumerate(powers[k]):
            mw = round(p * 1000)
            inc = (abs(mw) + 1800) // 3600 * (1 if mw >= 0 else -1)
            reg[m] = max(reg.get(m, 0) + inc, 0)
            expected.add((f"f{k}", i + 2, m, reg[m] / 1e6))
    got = {(x.source_file, x.line_no, x.meter_id, x.total_energy_kwh) for x in read_register_rows(spark, f"{root}/out").collect()}
    assert got == expected
    snap = {x.meter_id: x.total_energy_kwh for x in latest_snapshot(spark, f"{root}/ck", opening).collect()}
    assert snap == {m: v / 1e6 for m, v in reg.items()}


def test_a_job_with_an_interval_runs_until_it_is_stopped(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/in")
    query = start_window_job(spark, f"{root}/in", f"{root}/out", f"{root}/ck", trigger="1 second", state_partitions=2)
    try:
        for i, (rows, windows) in enumerate([([("A", "00:00:00", 230)], 0), ([("A", "00:10:00", 231)], 1), ([("B", "00:20:00", 232)], 2)]):
            drop_file(f"{root}/in", f"readings_{i}.csv", rows)
            query.processAllAvailable()
            assert len(emitted(spark, f"{root}/out")) == windows and query.isActive
    finally:
        query.stop()
    assert not query.isActive and query.exception() is None
