"""Energy registers against a sequential loop over hand-built and generated rows."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.operators.energy import (
    DELIVERY_ORDER,
    counted_readings,
    cumulative_energy,
    energy_snapshot,
    running_register,
    with_opening_energy,
)
from meterlake.schemas import READINGS_TABLE_SCHEMA
from meterlake.streaming.energy_stream import delivery_chunk

T0 = datetime(2024, 1, 1)
TS = "2024-01-01T00:00:00+00:00"


def reading(meter, power, line, ts=TS, source="f.csv", arrived=T0):
    return (meter, ts, 230.0, 5.0, power, 1.0, 50.0, 0.9, None, source, line, arrived)


def test_register_follows_the_worked_example(spark):
    rows = [
        reading("MTR-00001", 1080.0, 2),
        reading("MTR-00001", 1035.0, 3),
        reading("MTR-00001", -3600.0, 4),
        reading("MTR-00001", 720.0, 5),
        reading("MTR-00001", None, 6),
        reading("MTR-00002", 360.0, 7),
        reading(None, 500.0, 8),
        reading("MTR-00002", 1.0, 9, ts="garbage"),
    ]
    readings = spark.createDataFrame(rows, READINGS_TABLE_SCHEMA)
    opening = spark.createDataFrame([("MTR-00002", 1.5), ("MTR-00003", 2.0)], "meter_id string, total_energy_kwh double")
    out = cumulative_energy(readings, opening).orderBy("line_no").collect()
    assert [(r.meter_id, r.line_no, r.total_energy_kwh) for r in out] == [
        ("MTR-00001", 2, 0.0003),
        ("MTR-00001", 3, 0.000588),
        ("MTR-00001", 4, 0.0),
        ("MTR-00001", 5, 0.0002),
        ("MTR-00001", 6, 0.0002),
        ("MTR-00002", 7, 1.5001),
    ]
    snap = {r.meter_id: r.total_energy_kwh for r in energy_snapshot(readings, opening).collect()}
    assert snap == {"MTR-00001": 0.0002, "MTR-00002": 1.5001, "MTR-00003": 2.0}


def test_opening_energy_defaults_to_zero(spark):
    readings = spark.createDataFrame(
        [reading("MTR-00002", 1.0, 2), reading("mtr-00002", 1.0, 3), reading(None, 1.0, 4)], READINGS_TABLE_SCHEMA
    )
    opening = spark.createDataFrame([("MTR-00002", 1.5)], "meter_id string, total_energy_kwh double")
    got = {r.line_no: r.opening_kwh for r in with_opening_energy(readings, opening).collect()}
    assert got == {2: 1.5, 3: 0.0, 4: 0.0}


def sequential(rows, opening):
    """The register as a plain loop: rows are (meter, order, chunk, increment)."""
    reg, out = dict(opening), {}
    for meter, order, _, inc in sorted(rows, key=lambda r: (r[0], r[1])):
        reg[meter] = max(reg.get(meter, 0) + (inc or 0), 0)
        out[(meter, order)] = reg[meter]
    return out, reg


row_strategy = st.tuples(
    st.sampled_from(["a", "b", "hot"]),
    st.integers(0, 10_000),
    st.one_of(st.none(), st.integers(-5_000, 5_000)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    raw=st.lists(row_strategy, min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
    chunk_width=st.sampled_from([1, 7, 100, 100_000]),
    opening=st.dictionaries(st.sampled_from(["a", "b", "c"]), st.integers(0, 3_000), max_size=3),
)
def test_chunked_scan_equals_sequential_loop(spark, raw, chunk_width, opening):
    rows = [(m, o, o // chunk_width, inc) for m, o, inc in raw]
    df = spark.createDataFrame(rows, "meter_id string, ord long, chunk long, increment_ukwh long")
    open_df = spark.createDataFrame(list(opening.items()) or [("zz", 0)], "meter_id string, opening_ukwh long")
    registers, closing, spans = running_register(df, ["ord"], F.col("chunk"), opening=open_df)
    expected, final = sequential(rows, opening)
    got = {(r.meter_id, r.ord): r.register_ukwh for r in registers.collect()}
    assert got == expected
    for span in spans.collect():
        inside = sorted(o for m, o, c, _ in rows if m == span.meter_id and c == span.chunk)
        assert span.rows == len(inside)
        assert span.exit_ukwh == expected[(span.meter_id, inside[-1])]
        before = [o for m, o, c, _ in rows if m == span.meter_id and c < span.chunk]
        entry = expected[(span.meter_id, max(before))] if before else opening.get(span.meter_id, 0)
        assert span.entry_ukwh == entry
    got_closing = {r.meter_id: r.closing_ukwh for r in closing.collect()}
    assert got_closing == {m: final[m] for m in {r[0] for r in rows}}


def test_hot_meter_spreads_over_chunks(spark):
    """Many rows of one meter over many hours give the same registers as one chunk."""
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        power = -4000.0 if i % 7 == 0 else 900.0 + (i % 13)
        ts = (base + timedelta(seconds=37 * i)).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        rows.append(reading("MTR-00001", power, i + 2, ts=ts))
    readings = spark.createDataFrame(rows, READINGS_TABLE_SCHEMA)
    fine = {r.line_no: r.total_energy_kwh for r in cumulative_energy(readings, chunk_seconds=600).collect()}
    whole = {r.line_no: r.total_energy_kwh for r in cumulative_energy(readings, chunk_seconds=10**9).collect()}
    assert fine == whole
    reg, expected = 0, {}
    for i, r in enumerate(rows):
        mw = round(r[4] * 1000)
        inc = (abs(mw) + 1800) // 3600 * (1 if mw >= 0 else -1)
        reg = max(reg + inc, 0)
        expected[i + 2] = reg / 1e6
    assert fine == pytest.approx(expected)


def test_one_delivery_of_a_hot_meter_spreads_over_chunks(spark):
    """Files that arrive together are cut by file and minute; registers stay as
    in a plain loop over the delivery order."""
    rows = []
    for i in range(600):
        ts = (T0 + timedelta(seconds=i % 300)).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        rows.append(reading("MTR-00001", -9000.0 if i % 5 == 0 else 3600.0, i + 2, ts=ts, source=f"f{i // 300}.csv"))
    counted = counted_readings(spark.createDataFrame(rows, READINGS_TABLE_SCHEMA))
    registers, closing, chunks = running_register(counted, DELIVERY_ORDER, delivery_chunk())
    reg, expected = 0, {}
    for r in rows:
        reg = max(reg + round(r[4] / 3.6), 0)
        expected[r[10]] = reg
    assert {r.line_no: r.register_ukwh for r in registers.collect()} == expected
    assert closing.first().closing_ukwh == reg
    assert [r.rows for r in chunks.collect()] == [60] * 10
