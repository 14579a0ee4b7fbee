"""Tables that streams keep current, for several splits into micro-batches."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterlake.operators.curation import latest_delivery_only
from meterlake.operators.quality import first_delivery_only
from meterlake.operators.repair import window_repairs
from meterlake.operators.replay import delivered_rows
from meterlake.operators.window_averages import window_averages
from meterlake.plans import tables
from meterlake.schemas import READING_DECIMALS
from meterlake.sources import window_table
from meterlake.sources.csv_readings import stream_readings_table
from meterlake.sources.window_table import WindowTable
from meterlake.sources.windows import read_windows
from meterlake.streaming.batch_table import BatchTable
from meterlake.streaming.corrected_windows import WindowCorrections, read_corrected_windows, start_corrected_windows
from meterlake.streaming.fleet_board import newest_readings, read_fleet_board, start_fleet_board, usable_readings
from meterlake.streaming.window_job import await_done, start_window_job


def rows_of(df):
    return sorted(map(str, df.collect()))


def deliver(readings, folder, parts, part):
    """Put the deliveries of one of several equal parts of the arrival times into a watched folder."""
    first, last = (t.timestamp() for t in readings.agg(F.min("arrived_at"), F.max("arrived_at")).first())
    place = F.least(F.floor((F.col("arrived_at").cast("double") - first) / (last - first + 1e-6) * parts), F.lit(parts - 1))
    readings.where(place == part).coalesce(1).write.mode("append").parquet(folder)


def test_reading_merges_a_handful_of_folders(spark, tmp_path):
    def merge(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    table, pick, sums = BatchTable(f"{tmp_path}/t", merge, width=3), random.Random(1), {}
    assert table.read(spark) is None
    for batch in range(29):
        rows = [(pick.choice("abc"), pick.randrange(9)) for _ in range(3)] if batch % 7 else []
        for again in (False, True):  # a batch that runs twice counts once
            if again and batch % 5:
                continue
            table.write(merge(spark.createDataFrame(rows, "k string, n long")), batch)
        before = dict(sums)
        for k, n in rows:
            sums[k] = sums.get(k, 0) + n
        if batch % 9 == 8:
            assert dict(table.read(spark).collect()) == sums
            earlier = table.read(spark, before=batch)
            assert dict(earlier.collect()) == before
    assert len(table._folders(spark, 0, None)) == 3


@pytest.mark.parametrize("parts", [1, 3])
def test_fleet_board_does_not_depend_on_the_batches(spark, data_root, tmp_path, parts):
    readings, root = tables.readings(spark, f"{data_root}/odd"), str(tmp_path)
    want = {r.meter_id: r for r in newest_readings(usable_readings(readings)).collect()}
    for part in range(parts):
        deliver(readings, f"{root}/in", parts, part)
        await_done(start_fleet_board(stream_readings_table(spark, f"{root}/in"), f"{root}/board", f"{root}/ck", available_now=True), 600)
    board = read_fleet_board(spark, f"{root}/board").collect()
    latest = max(r.event_time for r in want.values())
    assert len(board) == len(want)
    for r in board:
        assert (r.event_time, r.source_file, r.line_no, r.voltage) == tuple(want[r.meter_id][c] for c in ("event_time", "source_file", "line_no", "voltage"))
        assert r.silent_seconds == int((latest - r.event_time).total_seconds())


def test_newest_reading_by_time_then_arrival_and_null_lowest(spark):
    t = "2026-03-02T10:00:00Z"
    rows = [(" mtr_00001", t, 1.0, "a", 2, datetime(2026, 3, 2, 11)), ("MTR-00001", t, None, "a", 2, datetime(2026, 3, 2, 11)), ("MTR-00001", t, 9.0, "b", 2, datetime(2026, 3, 2, 10)),
            ("MTR-1", t, 1.0, "a", 3, datetime(2026, 3, 2, 11)), ("MTR-00002", "soon", 1.0, "a", 4, datetime(2026, 3, 2, 11)), (None, t, 1.0, "a", 5, datetime(2026, 3, 2, 11))]
    readings = spark.createDataFrame(rows, "meter_id string, timestamp string, voltage double, source_file string, line_no int, arrived_at timestamp")
    readings = readings.withColumns({c: F.lit(None).cast("double") for c in ("current", "active_power", "power_factor")})
    assert [(r.meter_id, r.voltage) for r in newest_readings(usable_readings(readings)).collect()] == [("MTR-00001", 1.0)]


def run_window_stream(spark, watched, table, checkpoint):
    query = start_window_job(
        spark, watched, table.streamed, checkpoint, available_now=True, source="table", state_partitions=2, exact_decimals=READING_DECIMALS
    )
    await_done(query, 600)


def test_one_window_table_for_stream_and_maintenance(spark, data_root, tmp_path, monkeypatch):
    """The stream appends while a compaction is being written, files are uploaded
    again, and readers see every window once throughout."""
    readings, root = tables.readings(spark, f"{data_root}/sf0.001"), str(tmp_path)
    firsts = first_delivery_only(readings)
    table = WindowTable(spark, f"{root}/windows", "kept_windows", "maintained_test")
    table.create()
    table.create()
    assert table.read().count() == 0
    table.compact()
    assert table.covered_until() is None

    deliver(firsts, f"{root}/in", 3, 0)
    run_window_stream(spark, f"{root}/in", table, f"{root}/ck")
    before = rows_of(table.read())
    assert before

    write = window_table.write_version

    def write_while_the_stream_appends(*args):
        folder = write(*args)
        assert rows_of(spark.table("maintained_test.kept_windows")) == before
        deliver(firsts, f"{root}/in", 3, 1)
        run_window_stream(spark, f"{root}/in", table, f"{root}/ck")
        return folder

    monkeypatch.setattr(window_table, "write_version", write_while_the_stream_appends)
    table.compact()
    monkeypatch.setattr(window_table, "write_version", write)
    assert rows_of(table.read()) == rows_of(read_windows(spark, table.streamed))
    assert len(rows_of(table.read())) > len(before)

    deliver(firsts, f"{root}/in", 3, 2)
    run_window_stream(spark, f"{root}/in", table, f"{root}/ck")
    # What the real stream stored needs the same repairs as the replay of its exact sums.
    final = delivered_rows(readings).select(F.max("event_time") - F.expr("interval 5 minutes")).first()[0]
    current = window_averages(latest_delivery_only(readings), exact_decimals=READING_DECIMALS).where(F.col("window_end") <= final)
    assert rows_of(window_repairs(table.read(), current)) == rows_of(table.repair(readings))
    assert rows_of(table.read()) == rows_of(current)
    for _ in range(2):
        assert table.repair(readings).count() == 0
        table.compact()
        assert rows_of(table.read()) == rows_of(current)
    # Another session finds the same rows under the same name.
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows_of(other.table("maintained_test.kept_windows")) == rows_of(current)


@pytest.mark.parametrize("parts", [1, 3])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrected_windows_equal_the_averages_of_current_files(spark, data_root, tmp_path, scale, parts):
    readings, root = tables.readings(spark, f"{data_root}/{scale}"), str(tmp_path)
    for part in range(parts):
        deliver(readings, f"{root}/in", parts, part)
        await_done(start_corrected_windows(stream_readings_table(spark, f"{root}/in"), f"{root}/out", f"{root}/ck", available_now=True), 600)
    found = read_corrected_windows(spark, f"{root}/out")
    current = window_averages(latest_delivery_only(readings), exact_decimals=READING_DECIMALS)
    assert rows_of(found.drop("readings", "updated_at")) == rows_of(current)


def test_a_new_version_replaces_the_one_before_in_any_batches(spark, tmp_path):
    """Every order of batches gives the windows of the last versions, and the
    time of the last version that had readings there now or just before."""
    def version(name, hour, *rows):
        return [("A", t, v, name, datetime(2026, 3, 2, hour)) for t, v in rows]

    ten, eleven, bad = "2026-03-02T10:00:00Z", "2026-03-02T11:00:00Z", "later"
    versions = [version("f", 10, (ten, 1.0), (ten, 3.0)), version("g", 11, (ten, 5.0)), version("f", 12, (eleven, 7.0)), version("f", 13, (bad, 9.0)), version("g", 14, (ten, None))]
    want = {(10, None, 1, 14)}
    for n, cuts in enumerate([[], [1, 2, 3, 4], [3]]):
        apply = WindowCorrections(f"{tmp_path}/{n}")
        bounds = [0, *cuts, len(versions)]
        for batch, (a, b) in enumerate(zip(bounds, bounds[1:])):
            rows = spark.createDataFrame(sum(versions[a:b], []), "meter_id string, timestamp string, voltage double, source_file string, arrived_at timestamp")
            rows = rows.withColumns({c: F.lit(1.5) for c in ("current", "active_power", "reactive_power", "power_factor")})
            for _ in range(1 + (cuts == [3])):  # the second time as after a failure
                apply(rows, batch)
        found = read_corrected_windows(spark, f"{tmp_path}/{n}").collect()
        assert {(r.window_start.hour, r.avg_voltage, r.readings, r.updated_at.hour) for r in found} == want, cuts
