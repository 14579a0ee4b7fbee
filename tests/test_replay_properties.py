"""The batch replay of a file-per-batch stream against a plain simulation of
the stream over generated deliveries."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlake.operators.replay import dropped_late_rows, emitted_windows, pending_windows
from meterlake.schemas import READINGS_TABLE_SCHEMA

BASE = datetime(2024, 1, 1)
WINDOW = 300
LATENESS = 300


def simulate(deliveries):
    """deliveries: list of (arrival_seconds, [(meter, event_seconds or None, volts)]),
    taken in arrival order, one micro-batch each."""
    seen_max, dropped, groups = None, {}, {}
    for k, (arrival, rows) in enumerate(sorted(deliveries, key=lambda d: d[0])):
        mark = None if seen_max is None else seen_max - LATENESS
        for meter, t, volts in rows:
            if t is None:
                continue
            start = t - t % WINDOW
            if mark is not None and start + WINDOW <= mark:
                dropped[arrival] = dropped.get(arrival, 0) + 1
                continue
            groups.setdefault((meter, start), []).append(volts)
        times = [t for _, t, _ in rows if t is not None]
        if times:
            seen_max = max(times) if seen_max is None else max(seen_max, max(times))
    final = None if seen_max is None else seen_max - LATENESS
    closed = {k: sum(v) / len(v) for k, v in groups.items() if final is not None and k[1] + WINDOW <= final}
    still_open = {k for k in groups if k not in closed}
    return dropped, closed, still_open


def as_rows(deliveries):
    out = []
    for arrival, rows in deliveries:
        for i, (meter, t, volts) in enumerate(rows):
            text = "bad" if t is None else (BASE + timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%S+00:00")
            out.append((meter, text, volts, 1.0, 1.0, 1.0, 50.0, 0.9, 0.0, f"f{arrival}", i + 2,
                        BASE + timedelta(seconds=arrival)))
    return out


reading = st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), st.integers(0, 3_600)), st.integers(200, 250).map(float))
delivery_sets = st.lists(
    st.tuples(st.integers(0, 10_000), st.lists(reading, min_size=1, max_size=4)),
    min_size=1, max_size=12, unique_by=lambda d: d[0],
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries=delivery_sets)
def test_replay_equals_simulation(spark, deliveries):
    df = spark.createDataFrame(as_rows(deliveries), READINGS_TABLE_SCHEMA)
    dropped, closed, still_open = simulate(deliveries)
    got_dropped = {int(r.source_file[1:]): r.dropped_rows for r in dropped_late_rows(df).collect()}
    assert got_dropped == dropped
    got_closed = {(r.meter_id, int((r.window_start - BASE).total_seconds())): r.avg_voltage
                  for r in emitted_windows(df).collect()}
    assert got_closed.keys() == closed.keys()
    assert all(abs(got_closed[k] - closed[k]) < 1e-9 for k in closed)
    got_open = {(r.meter_id, int((r.window_start - BASE).total_seconds())) for r in pending_windows(df).collect()}
    assert got_open == still_open
