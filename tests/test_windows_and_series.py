"""Window averages, series and previews on hand-built rows."""

from datetime import datetime

from meterlake.operators.quality import first_delivery_only, split_readings
from meterlake.operators.series import long_series, metric_series, preview
from meterlake.operators.window_averages import window_averages
from meterlake.schemas import READINGS_TABLE_SCHEMA, WINDOW_SCHEMA

T0 = datetime(2024, 1, 1)


def reading(meter, ts, v, i, p, q, pf, source="a.csv", line=2, arrived=T0):
    return (meter, ts, v, i, p, q, 50.0, pf, 0.0, source, line, arrived)


ROWS = [
    reading("MTR-00001", "2024-01-01T00:00:00+00:00", 230.0, 5.0, 1035.0, 100.0, 0.9),
    reading("MTR-00001", "2024-01-01T00:00:00+00:00", 232.0, 3.0, 591.6, 50.0, 0.85),
    reading("MTR-00002", "2024-01-01T00:04:59.999999+00:00", 225.0, 1.0, 198.0, 20.0, 0.88),
    reading("MTR-00002", "2024-01-01T00:05:00+00:00", 228.0, 0.0, 0.0, 0.0, 0.0),
    reading("MTR-00002", "2024-01-01T00:05:01+00:00", None, None, None, None, None),
    reading(None, "2024-01-01T00:06:00+00:00", 1.0, 1.0, 1.0, 1.0, 1.0),
    reading("mtr-00002", "2024-01-01T00:06:00Z", 2.0, 2.0, 2.0, 2.0, 0.5),
    reading("MTR-00003", "not a time", 2.0, 2.0, 2.0, 2.0, 0.5),
]


def test_five_minute_windows(spark):
    df = spark.createDataFrame(ROWS, READINGS_TABLE_SCHEMA)
    got = {
        (r.meter_id, r.window_start.strftime("%H:%M")): r
        for r in window_averages(df).collect()
    }
    assert set(got) == {
        ("MTR-00001", "00:00"), ("MTR-00002", "00:00"), ("MTR-00002", "00:05"),
        (None, "00:05"), ("mtr-00002", "00:05"),
    }
    a = got[("MTR-00001", "00:00")]
    assert (a.avg_voltage, a.avg_current, a.avg_reactive_power, a.avg_power_factor) == (231.0, 4.0, 75.0, 0.875)
    assert abs(a.avg_active_power - 813.3) < 1e-9
    b = got[("MTR-00002", "00:05")]
    assert (b.avg_voltage, b.avg_current, b.avg_power_factor) == (228.0, 0.0, 0.0)
    assert got[("MTR-00002", "00:00")].window_end.strftime("%H:%M") == "00:05"


def test_hourly_mean_is_weighted_mean_of_five_minute_means(spark):
    df = spark.createDataFrame(ROWS, READINGS_TABLE_SCHEMA)
    hourly = {r.meter_id: r.avg_voltage for r in window_averages(df, "1 hour").collect()}
    assert hourly["MTR-00002"] == (225.0 + 228.0) / 2
    assert hourly["MTR-00001"] == 231.0


def test_legacy_layout_has_seven_columns(spark):
    from meterlake.schemas import LEGACY_WINDOW_METRICS
    df = spark.createDataFrame(ROWS, READINGS_TABLE_SCHEMA)
    cols = window_averages(df, metrics=LEGACY_WINDOW_METRICS).columns
    assert cols == ["meter_id", "window_start", "window_end", "avg_voltage", "avg_current",
                    "avg_active_power", "avg_power_factor"]


def windows_frame(spark):
    rows = [
        ("MTR-00002", datetime(2024, 1, 1, 0, 5), datetime(2024, 1, 1, 0, 10), 228.0, 0.0, 0.0, None, 0.0),
        (None, datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 5), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("MTR-00001", datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 5), 231.0, 4.0, 813.3, 75.0, 0.875),
        ("MTR-00001", datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 5), 231.0, 4.0, 813.3, 75.0, 0.875),
        ("MTR-00002", datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 5), None, 1.0, 198.0, 20.0, 0.88),
    ]
    return spark.createDataFrame(rows, WINDOW_SCHEMA)


def test_series_order_and_nulls(spark):
    s = metric_series(windows_frame(spark), "avg_voltage").collect()
    assert [(r.time.minute, r.meter_id, r.avg_voltage) for r in s] == [
        (0, "MTR-00001", 231.0), (0, "MTR-00001", 231.0), (0, "MTR-00002", None), (0, None, 1.0),
        (5, "MTR-00002", 228.0),
    ]


def test_long_series_has_four_rows_per_window(spark):
    w = windows_frame(spark)
    long = long_series(w)
    assert long.columns == ["time", "meter_id", "metric", "value"]
    assert long.count() == 4 * w.count()
    volts = sorted((r.time, r.meter_id or "", r.value or -1) for r in long.where("metric = 'avg_voltage'").collect())
    panel = sorted((r.time, r.meter_id or "", r.avg_voltage or -1) for r in metric_series(w, "avg_voltage").collect())
    assert volts == panel
    assert long.where("metric = 'avg_reactive_power'").count() == 0


def test_preview_is_a_sub_multiset(spark):
    w = windows_frame(spark)
    assert len(preview(w, 3).collect()) == 3
    assert len(preview(w).collect()) == 5
    first = preview(w, 2, order_by=["window_start", "meter_id"]).collect()
    assert [(r.window_start.minute, r.meter_id) for r in first] == [(0, "MTR-00001"), (0, "MTR-00001")]
    assert "TakeOrderedAndProject" in preview(w, 2, order_by=["meter_id"])._jdf.queryExecution().executedPlan().toString()


def test_first_delivery_keeps_repeats_and_drops_redeliveries(spark):
    later = datetime(2024, 1, 2)
    rows = [
        reading("A", "2024-01-01T00:00:00Z", 1.0, 1.0, 1.0, 1.0, 1.0, source="x.csv", line=2),
        reading("A", "2024-01-01T00:00:00Z", 1.0, 1.0, 1.0, 1.0, 1.0, source="x.csv", line=2),
        reading("A", "2024-01-01T00:00:00Z", 9.0, 1.0, 1.0, 1.0, 1.0, source="x.csv", line=2, arrived=later),
        reading("B", "2024-01-01T00:00:00Z", 2.0, 1.0, 1.0, 1.0, 1.0, source="y.csv", line=2, arrived=later),
    ]
    df = spark.createDataFrame(rows, READINGS_TABLE_SCHEMA)
    kept = first_delivery_only(df)
    assert kept.columns == df.columns
    assert sorted((r.source_file, r.voltage) for r in kept.collect()) == [("x.csv", 1.0), ("x.csv", 1.0), ("y.csv", 2.0)]


def test_quarantine_reasons(spark):
    rows = [
        reading(None, "garbage", 1.0, 1.0, 1.0, 1.0, 1.0, line=2),
        reading("A", "garbage", 1.0, 1.0, 1.0, 1.0, 1.0, line=3),
        reading("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, line=4),
        reading(" a ", "2024-01-01T00:00:00Z", None, None, None, None, None, line=5),
    ]
    clean, bad = split_readings(spark.createDataFrame(rows, READINGS_TABLE_SCHEMA))
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(2, "no_meter"), (3, "bad_timestamp"), (4, "bad_timestamp")]
    assert [r.line_no for r in clean.collect()] == [5]


def test_exact_mean_agrees_with_avg(spark):
    df = spark.createDataFrame(ROWS, READINGS_TABLE_SCHEMA)
    plain = {(r.meter_id, r.window_start): r for r in window_averages(df).collect()}
    exact = {(r.meter_id, r.window_start): r for r in window_averages(df, exact_decimals=3).collect()}
    assert plain.keys() == exact.keys()
    for k in plain:
        for c in ("avg_voltage", "avg_current", "avg_active_power", "avg_power_factor"):
            a, b = plain[k][c], exact[k][c]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
