"""The window job that keeps the readings it does not count."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterlake.operators.replay import dropped_late_rows, emitted_windows
from meterlake.operators.window_averages import with_event_time
from meterlake.streaming.guarded_windows import GuardedWindows, read_guarded_windows, read_set_aside

START = datetime(2026, 3, 2)
MEASURES = ["voltage", "current", "active_power", "reactive_power", "power_factor"]
COLUMNS = "meter_id string, timestamp string, source_file string, line_no int, arrived_at timestamp, " + ", ".join(f"{m} double" for m in MEASURES)


def rows_of(df):
    return sorted(map(str, df.collect()))


def made_up_deliveries(n, clock_errors=0.0):
    """Files a few minutes apart, with late and invalid times, missing ids and wrong clocks."""
    pick, files = random.Random(n), []
    for f in range(n):
        arrived, rows = START + timedelta(minutes=4 * f), []
        for line in range(12):
            time = arrived - timedelta(seconds=pick.choice([5, 30, 100, 700, 2000]))
            if pick.random() < clock_errors:
                time += timedelta(days=365)
            text = pick.choice([time.isoformat() + "Z"] * 9 + ["soon", None])
            rows.append((pick.choice(["A", "B", None]), text, f"f{f:03}", line, arrived, *[pick.choice([None, 0.5, 2.0, 8.25]) for _ in MEASURES]))
        files.append(rows)
    return files


def test_late_readings_and_windows_are_those_of_a_watermark(spark, tmp_path):
    path, deliveries = str(tmp_path), made_up_deliveries(12)
    for batch, rows in enumerate(deliveries):
        # A new object each time, as after a restart; one batch runs twice.
        for _ in range(1 + (batch == 7)):
            GuardedWindows(path)(spark.createDataFrame(rows, COLUMNS), batch)
    readings = spark.createDataFrame(sum(deliveries, []), COLUMNS)
    aside = read_set_aside(spark, path)
    dropped = dropped_late_rows(readings)
    assert dropped.count() > 0
    assert rows_of(aside.groupBy("source_file", "arrived_at").agg(F.count("*").alias("dropped_rows"))) == rows_of(dropped)
    assert rows_of(read_guarded_windows(spark, path)) == rows_of(emitted_windows(readings))
    assert aside.where("reason <> 'late' or late_seconds < 0 or late_seconds is null").isEmpty()


@pytest.mark.parametrize("at", [0, 5])
def test_wrong_clocks_close_no_windows(spark, tmp_path, at):
    """The result is that of the same deliveries without the readings from the future."""
    wrong = made_up_deliveries(8, clock_errors=0.2)
    guard = GuardedWindows(f"{tmp_path}/guarded", most_ahead_seconds=300)
    plain = GuardedWindows(f"{tmp_path}/plain")
    ahead = F.coalesce(F.col("event_time") > F.col("arrived_at"), F.lit(False))
    for batch, rows in enumerate([sum(wrong[: at + 1], []), sum(wrong[at + 1 :], [])]):
        readings = spark.createDataFrame(rows, COLUMNS)
        guard(readings, batch)
        plain(with_event_time(readings).where(~ahead).drop("event_time"), batch)
    assert rows_of(read_guarded_windows(spark, f"{tmp_path}/guarded")) == rows_of(read_guarded_windows(spark, f"{tmp_path}/plain"))
    aside = read_set_aside(spark, f"{tmp_path}/guarded")
    everything = with_event_time(spark.createDataFrame(sum(wrong, []), COLUMNS))
    assert aside.where("reason = 'ahead'").count() == everything.where(ahead).count() > 0


def test_nothing_delivered(spark, tmp_path):
    assert read_guarded_windows(spark, str(tmp_path)) is None
    GuardedWindows(str(tmp_path))(spark.createDataFrame([], COLUMNS), 0)
    assert read_guarded_windows(spark, str(tmp_path)).isEmpty() and read_set_aside(spark, str(tmp_path)).isEmpty()
