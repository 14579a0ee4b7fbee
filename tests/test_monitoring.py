"""Changed re-uploads and replayed late rows on hand-built deliveries."""

from datetime import datetime

from meterlake.operators.monitoring import redelivered_changes
from meterlake.operators.replay import dropped_late_rows, emitted_windows, pending_windows
from meterlake.schemas import READINGS_TABLE_SCHEMA


def row(meter, ts, volts, src, line, arrived):
    return (meter, f"2024-01-01T{ts}+00:00", volts, 1.0, 1.0, 1.0, 50.0, 0.9, 0.0, src, line, arrived)


def test_changed_redeliveries(spark):
    t1, t2 = datetime(2024, 1, 1, 1), datetime(2024, 1, 1, 2)
    rows = [
        row("A", "00:00:00", 230.0, "f", 2, t1), row("A", "00:00:00", 231.0, "f", 3, t1), row("A", "00:00:00", None, "f", 4, t1),
        row("A", "00:00:00", 230.0, "f", 2, t2), row("A", "00:00:00", 235.0, "f", 3, t2), row("A", "00:00:00", None, "f", 4, t2),
        row("B", "00:00:00", 1.0, "g", 2, t1),
    ]
    got = redelivered_changes(spark.createDataFrame(rows, READINGS_TABLE_SCHEMA)).collect()
    assert [(r.source_file, r.line_no, r.changed_column, r.first_value, r.new_value) for r in got] == [
        ("f", 3, "voltage", "231.0", "235.0")
    ]


def test_changed_redeliveries_do_not_depend_on_row_order(spark):
    t1, t2 = datetime(2024, 1, 1, 1), datetime(2024, 1, 1, 2)
    rows = [row("A", "00:00:00", v, "f", n, t) for v, n, t in [(230.0, 2, t1), (231.0, 2, t1), (231.0, 2, t2), (240.0, 3, t1), (239.0, 3, t1), (250.0, 3, t2)]]
    for order in (rows, rows[::-1]):
        got = redelivered_changes(spark.createDataFrame(order, READINGS_TABLE_SCHEMA).coalesce(1)).collect()
        assert [(r.line_no, r.first_value, r.new_value) for r in got] == [(3, "239.0", "250.0")]


def test_replay_of_the_watermark_scenario(spark):
    """Five deliveries, one file each: the 998 V row arrives after its window
    closed and is dropped; the newest window stays open."""
    files = [
        [("A", "00:00:00", 230), ("A", "00:00:00", 232), ("A", "00:04:59.999999", 234), ("B", "00:05:00", 220)],
        [("A", "00:09:59", 228)],
        [("A", "00:01:00", 236), ("B", "00:10:00", 222)],
        [("A", "00:02:00", 998)],
        [("B", "00:20:00", 225)],
    ]
    rows = []
    for k, f in enumerate(files):
        for i, (m, ts, v) in enumerate(f):
            rows.append(row(m, ts, float(v), f"file{k}", i + 2, datetime(2024, 1, 1, 1, k)))
    readings = spark.createDataFrame(rows, READINGS_TABLE_SCHEMA)
    assert [(r.source_file, r.dropped_rows) for r in dropped_late_rows(readings).collect()] == [("file3", 1)]
    closed = {(r.meter_id, r.window_start.strftime("%H:%M"), r.avg_voltage) for r in emitted_windows(readings).collect()}
    assert closed == {("A", "00:00", 233.0), ("A", "00:05", 228.0), ("B", "00:05", 220.0), ("B", "00:10", 222.0)}
    open_ = {(r.meter_id, r.window_start.strftime("%H:%M")) for r in pending_windows(readings).collect()}
    assert open_ == {("B", "00:20")}


def test_outage_runs_cross_chunk_boundaries(spark):
    from meterlake.operators.monitoring import outage_intervals

    volts = [230, 0, 0, 0, 231, 0, None, 0, 229, 0]
    rows = [row("A", f"00:{i:02d}:30", None if v is None else float(v), "f", i + 2, datetime(2024, 1, 1, 1))
            for i, v in enumerate(volts)]
    rows.append(row("B", "00:00:30", 0.0, "g", 2, datetime(2024, 1, 1, 1)))
    df = spark.createDataFrame(rows, READINGS_TABLE_SCHEMA)
    for width in (60, 180, 3600):
        got = sorted((r.meter_id, r.start.minute, r.end.minute, r.readings)
                     for r in outage_intervals(df, chunk_seconds=width).collect())
        assert got == [("A", 1, 3, 3), ("A", 5, 7, 2), ("A", 9, 9, 1), ("B", 0, 0, 1)], width


def test_changed_redeliveries_against_pandas(spark, data_root):
    """The whole readings table against a pandas brute force."""
    import pandas as pd

    from meterlake.plans.monitoring_jobs import changed_redeliveries

    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        r = pd.read_parquet(f"{folder}/meter_readings.parquet")
        first = r.groupby("source_file")["arrived_at"].transform("min")
        later = r[r.arrived_at > first]
        cols = ["meter_id", "timestamp", "voltage", "current", "active_power", "reactive_power",
                "frequency", "power_factor", "total_energy_kwh"]
        firsts = r[r.arrived_at == first].sort_values(cols, na_position="first")
        same = later.merge(firsts.drop_duplicates(["source_file", "line_no", *cols]), on=["source_file", "line_no", *cols], how="left", indicator=True)
        later = later[(same["_merge"] == "left_only").to_numpy()]
        firsts = firsts.drop_duplicates(["source_file", "line_no"])
        both = later.merge(firsts, on=["source_file", "line_no"], suffixes=("", "_f"))

        def changed(row):
            for c in cols:
                a, b = row[c], row[c + "_f"]
                if pd.isna(a) and pd.isna(b):
                    continue
                if pd.isna(a) != pd.isna(b) or a != b:
                    return c
            return None

        both["changed"] = both.apply(changed, axis=1) if len(both) else []
        expected = sorted((s, int(n), c) for s, n, c in both[both.changed.notna()][["source_file", "line_no", "changed"]].itertuples(index=False))
        got = sorted((x.source_file, x.line_no, x.changed_column) for x in changed_redeliveries(spark, folder).collect())
        assert got == expected, scale
