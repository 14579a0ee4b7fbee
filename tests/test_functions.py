"""Column functions on small hand-built rows, odd values included."""

from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from meterlake.functions import (
    active_power,
    canonical_timestamp_text,
    clamp_current,
    energy_increment_ukwh,
    is_number,
    iso_timestamp_from_epoch,
    meter_id_from_number,
    parse_event_time,
    power_factor,
    reactive_power,
    round3,
)
from meterlake.functions.timestamps import batch_label, batch_label_from_epoch


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc).replace(tzinfo=None)


EVENT_TIMES = [
    ("2024-01-01T12:00:01.250000+12:00", utc(2024, 1, 1, 0, 0, 1, 250000)),
    ("2026-03-02T10:15:05+00:00", utc(2026, 3, 2, 10, 15, 5)),
    ("2026-03-02T10:15:05Z", utc(2026, 3, 2, 10, 15, 5)),
    ("2026-03-02T10:15:05", utc(2026, 3, 2, 10, 15, 5)),
    ("2026-03-02T10:15:05-05:00", utc(2026, 3, 2, 15, 15, 5)),
    ("2026-03-02T10:15:05.5+01:00", utc(2026, 3, 2, 9, 15, 5, 500000)),
    ("1970-01-01T00:00:00+00:00", utc(1970, 1, 1)),
    ("2026-02-30T10:00:00+00:00", None),
    ("2026-03-02 25:61:00", None),
    ("2026-03-02T25:61:00+00:00", None),
    ("2026-03-02 10:15:05", None),
    ("2026-03-02", None),
    ("2026-03-02T10:15:05.1234567+00:00", None),
    (" 2026-03-02T10:15:05+00:00", None),
    ("N/A", None),
    ("not a time", None),
    ("--", None),
    ("", None),
    (None, None),
]


def test_event_time_is_strict_and_offset_aware(spark):
    df = spark.createDataFrame([(t,) for t, _ in EVENT_TIMES], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [e for _, e in EVENT_TIMES]


def test_event_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-02T10:15:05",)], "t string")
        micros = df.select(F.unix_micros(parse_event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(datetime(2026, 3, 2, 10, 15, 5, tzinfo=timezone.utc).timestamp()) * 1_000_000


def test_canonical_text_round_trips(spark):
    df = spark.createDataFrame([(t,) for t, _ in EVENT_TIMES], "t string")
    rows = df.select(canonical_timestamp_text("t").alias("c"), parse_event_time("t").alias("e")).collect()
    expected = {
        "2024-01-01T12:00:01.250000+12:00": "2024-01-01T00:00:01.250000+00:00",
        "2026-03-02T10:15:05Z": "2026-03-02T10:15:05+00:00",
        "2026-03-02T10:15:05-05:00": "2026-03-02T15:15:05+00:00",
    }
    for (text, _), row in zip(EVENT_TIMES, rows):
        if text in expected:
            assert row.c == expected[text]
        assert (row.c is None) == (row.e is None)
    back = spark.createDataFrame([(r.c,) for r in rows if r.c], "t string").select(parse_event_time("t")).collect()
    assert [b[0] for b in back] == [r.e for r in rows if r.c]


def test_epoch_text_and_batch_label(spark):
    df = spark.createDataFrame([(1704067200.0,), (1704067200.25,), (1704067199.984375,), (None,)], "e double")
    rows = df.select(
        iso_timestamp_from_epoch("e").alias("iso"), batch_label_from_epoch("e").alias("label")
    ).collect()
    assert [r.iso for r in rows] == [
        "2024-01-01T00:00:00+00:00",
        "2024-01-01T00:00:00.250000+00:00",
        "2023-12-31T23:59:59.984375+00:00",
        None,
    ]
    assert [r.label for r in rows] == ["20240101T000000Z", "20240101T000000Z", "20231231T235959Z", None]


def test_batch_label_of_timestamp(spark):
    df = spark.createDataFrame([(utc(2024, 1, 1, 0, 0, 0, 999999),)], "t timestamp")
    assert df.select(batch_label(F.col("t"))).first()[0] == "20240101T000000Z"


def test_meter_id_pads_and_never_truncates(spark):
    df = spark.createDataFrame([(1,), (123456,), (1017,), (None,)], "n bigint")
    assert [r[0] for r in df.select(meter_id_from_number("n")).collect()] == [
        "MTR-00001", "MTR-123456", "MTR-01017", None,
    ]


def test_derived_measures(spark):
    rows = [
        (230.0, 5.0, 0.9, 0.1),
        (230.0, 0.0, 0.9, 0.1),
        (230.0, -0.4, 0.9, 0.1),
        (230.0, None, 0.9, 0.1),
        (None, 5.0, 0.9, 0.1),
        (230.0, 5.0, None, 0.1),
        (230.0, 5.0, 0.9, None),
    ]
    df = spark.createDataFrame(rows, "v double, i double, k double, r double")
    p = active_power("v", "i", "k")
    out = df.select(
        clamp_current("i").alias("c"), p.alias("p"), reactive_power(p, "r").alias("q"),
        power_factor("v", "i", p).alias("pf"),
    ).collect()
    assert [r.c for r in out] == [5.0, 0.0, 0.0, None, 5.0, 5.0, 5.0]
    assert out[0].p == 230.0 * 5.0 * 0.9
    assert out[0].q == pytest.approx(103.5)
    assert out[0].pf == pytest.approx(0.9)
    assert out[1].p == 0.0 and out[1].pf == 0.0
    assert out[2].p == 0.0 and out[2].pf == 0.0
    assert all(r.p is None and r.pf is None for r in out[3:6])
    assert out[6].q is None and out[6].pf is not None


def test_power_factor_clamps(spark):
    df = spark.createDataFrame([(230.0, 5.0, 2000.0), (230.0, 5.0, -100.0), (230.0, 5.0, None)], "v double, i double, p double")
    got = [r[0] for r in df.select(power_factor("v", "i", F.col("p"))).collect()]
    assert got == [1.0, 0.0, None]


def test_energy_increment_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1080.0,), (1035.0,), (-3600.0,), (-1035.0,), (0.0,), (None,), (1.8,), (1.7994,)], "p double")
    got = [r[0] for r in df.select(energy_increment_ukwh("p")).collect()]
    assert got == [300, 288, -1000, -288, 0, None, 1, 0]


def shortest_half_up(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def test_round3_uses_the_shortest_decimal_text(spark):
    values = [230.0015, 2.6745, 1.0005, -1.0005, 0.0004999, 9999.9995, 123.456, -0.0005, 1e-7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round3("x")).collect()]
    assert got == [shortest_half_up(v) for v in values]


def test_number_check(spark):
    texts = ["230.0", "5e-05", "-1", "+2.5", ".5", "1.", "1E10", "ERR", "n/a", "", None, "1d", "NaN", "0x10", " 7", "1.2.3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_number(F.col("t"))).collect()]
    assert got == [True, True, True, True, True, True, True, False, False, False, False, False, False, False, False, False]


def test_a_final_line_break_is_no_part_of_a_time_or_number(spark):
    from meterlake.functions.timestamps import parse_event_time
    from meterlake.functions.validation import parse_number

    rows = spark.createDataFrame([(f"2026-03-02T10:15:05{z}{end}", f"230.5{end}") for z in ("", "Z", "+00:00") for end in ("\n", "\r", "\r\n")], "t string, n string")
    assert {tuple(r) for r in rows.select(parse_event_time("t"), parse_number(rows.n)).collect()} == {(None, None)}
