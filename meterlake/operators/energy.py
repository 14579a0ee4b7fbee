"""Cumulative energy registers.

Per meter, in a given order, each row adds an increment in whole micro-kWh and
a register that would go negative becomes 0, carrying no debt:

    r[n] = max(r[n-1] + a[n], 0),  r[0] = opening

This is a reflected running sum, and its closed form is

    r[n] = max(x + P[n], P[n] - min(P[1..n]))   with P the prefix sums of a.

A plain window over each meter would sort a whole meter in one task, and one
meter (a feeder) may hold a large share of all rows. So the scan runs in two
levels. Rows are cut into chunks that follow the order (for example the hour
of the event time). Level one computes prefix sums inside each (meter, chunk)
partition. Each chunk then acts on the register as ``x -> max(x + S, C)``, and
such maps compose associatively; level two combines them over the chunk
summaries of each meter, a table far smaller than the rows. Everything stays in
exact long arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import (
    kwh_to_ukwh,
    milliwatts,
    ukwh_increment,
    ukwh_to_kwh,
)
from meterlake.functions.timestamps import parse_event_time
from meterlake.operators.filtering import keep_where

DEFAULT_CHUNK_SECONDS = 3600

# Orders of the readings within a meter. Rows equal on the stated order (the
# same line delivered twice in one arrival) are then taken by time text and
# power, NULL first, so that every run gives the same registers.
TIE_BREAK = ["timestamp", "active_power"]
EVENT_ORDER = ["event_time", "arrived_at", "source_file", "line_no"] + TIE_BREAK
DELIVERY_ORDER = ["arrived_at", "source_file", "event_time", "line_no"] + TIE_BREAK


def time_chunk(ts: Column, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Number of the ``chunk_seconds`` interval holding a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def opening_registers(registers: DataFrame) -> DataFrame:
    """A snapshot (meter_id, total_energy_kwh) as (meter_id, opening_ukwh)."""
    return registers.select("meter_id", kwh_to_ukwh("total_energy_kwh").alias("opening_ukwh"))


def running_register(
    rows: DataFrame,
    order: list[str],
    chunk: Column,
    increment: str = "increment_ukwh",
    opening: DataFrame | None = None,
    key: str = "meter_id",
    with_closing: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The register after each row, the closing register of each meter, and
    the register on entering and leaving each chunk.

    ``rows`` holds ``key``, the ``order`` columns and ``increment`` (NULL adds
    nothing). ``chunk`` must not decrease along ``order`` within a meter.
    ``opening`` is (key, opening_ukwh); meters it lacks start at 0.

    Returns ``(rows + register_ukwh, closing, chunks)`` where closing is
    (key, closing_ukwh) for every meter with at least one row and chunks is
    (key, chunk, rows, entry_ukwh, exit_ukwh). ``with_closing`` also gives every
    row its meter's ``closing_ukwh``, for callers that write the rows anyway.
    """
    inc = F.coalesce(F.col(increment), F.lit(0)).cast("long")
    staged = rows.withColumn("_inc", inc).withColumn("_chunk", chunk)

    in_chunk = (
        Window.partitionBy(key, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = staged.withColumn("_p", F.sum("_inc").over(in_chunk)).withColumn(
        "_pmin", F.min("_p").over(in_chunk)
    )

    # Each chunk maps the register x on entry to max(x + S, S - min P).
    chunks = local.groupBy(key, "_chunk").agg(
        F.sum("_inc").alias("_s"), F.min("_p").alias("_mn"), F.count(F.lit(1)).alias("_rows")
    )
    if opening is not None:
        chunks = chunks.join(opening, key, "left")
    else:
        chunks = chunks.withColumn("opening_ukwh", F.lit(None).cast("long"))
    chunks = chunks.withColumn("_open", F.coalesce(F.col("opening_ukwh"), F.lit(0)).cast("long"))

    # Register on entry to chunk c: T[c-1] + max(opening, max over k < c of (C[k] - T[k])),
    # with T the inclusive prefix sums of S and C = S - min P.
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    upto = by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        chunks.withColumn("_t", F.sum("_s").over(upto))
        .withColumn("_d", F.col("_s") - F.col("_mn") - F.col("_t"))
        .withColumn("_dprev", F.max("_d").over(before))
        .withColumn("_x", F.col("_t") - F.col("_s") + F.greatest(F.col("_open"), F.col("_dprev")))
    )

    entries = chunks.select(key, "_chunk", "_x")
    if with_closing:
        whole = Window.partitionBy(key)
        last = F.sum("_s").over(whole) + F.greatest(F.col("_open"), F.max("_d").over(whole))
        entries = chunks.select(key, "_chunk", "_x", last.alias("closing_ukwh"))
    registers = local.join(entries, [key, "_chunk"]).withColumn(
        "register_ukwh",
        F.greatest(F.col("_x") + F.col("_p"), F.col("_p") - F.col("_pmin")),
    )
    registers = registers.drop("_inc", "_chunk", "_p", "_pmin", "_x")

    closing = chunks.groupBy(key).agg(
        (F.sum("_s") + F.greatest(F.first("_open"), F.max("_d"))).alias("closing_ukwh")
    )
    spans = chunks.select(
        key,
        F.col("_chunk").alias("chunk"),
        F.col("_rows").alias("rows"),
        F.col("_x").alias("entry_ukwh"),
        F.greatest(F.col("_x") + F.col("_s"), F.col("_s") - F.col("_mn")).alias("exit_ukwh"),
    )
    return registers, closing, spans


def counted_readings(readings: DataFrame, power: str = "active_power", seconds: int = 1) -> DataFrame:
    """Readings that move a register: non-NULL meter_id and a valid event
    time, with ``event_time`` and ``increment_ukwh`` (``seconds`` of the
    reading's power, rounded half away from zero; NULL power adds 0). Only the
    columns that order readings are kept beside these."""
    readings = readings.select("meter_id", "timestamp", power, "source_file", "arrived_at", "line_no")
    timed = readings.withColumn("event_time", parse_event_time("timestamp"))
    counted = keep_where(timed, F.col("meter_id").isNotNull() & F.col("event_time").isNotNull())
    return counted.withColumn("increment_ukwh", ukwh_increment(milliwatts(power), seconds))


def cumulative_energy(
    readings: DataFrame,
    opening: DataFrame | None = None,
    order: list[str] = EVENT_ORDER,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """The meter's register after each counted reading, in kWh.

    Readings are taken per meter in event-time order (then arrived_at,
    source_file, line_no). ``opening`` is a snapshot (meter_id,
    total_energy_kwh); without one every meter starts from nothing.
    Returns source_file, arrived_at, line_no, meter_id, event_time and
    total_energy_kwh.
    """
    rows = counted_readings(readings)
    chunk_col = order[0]
    registers, _, _ = running_register(
        rows,
        order,
        time_chunk(F.col(chunk_col), chunk_seconds),
        opening=opening_registers(opening) if opening is not None else None,
    )
    return registers.select(
        "source_file",
        "arrived_at",
        "line_no",
        "meter_id",
        "event_time",
        ukwh_to_kwh(F.col("register_ukwh")).alias("total_energy_kwh"),
    )


def with_newest_snapshot(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``rows`` with ``snapshot_at`` and ``snapshot_kwh`` of their meter's newest
    snapshot at or before ``event_time``; NULL without one.

    A snapshot is valid until the next one of its meter. Its row is repeated for
    every day in between, so that a reading meets the few snapshots that are valid
    on its day and not the meter's whole history.
    """
    last_day = rows.select(F.to_date(F.max("event_time"))).scalar()
    following = F.lead("taken_at").over(Window.partitionBy("meter_id").orderBy("taken_at"))
    valid = snapshots.select("meter_id", F.col("taken_at").alias("snapshot_at"), following.alias("_until"), F.col("total_energy_kwh").alias("snapshot_kwh"))
    first, last = F.to_date("snapshot_at"), F.least(F.to_date("_until"), last_day)
    days = F.when(first <= last, F.sequence(first, last))
    by_day = valid.withColumn("_day", F.explode(days)).alias("s")
    in_force = F.expr("r.meter_id = s.meter_id and r._day = s._day and r.event_time >= snapshot_at and (_until is null or r.event_time < _until)")
    found = rows.withColumn("_day", F.to_date("event_time")).alias("r").join(by_day, in_force, "left")
    return found.select(*[F.col(f"r.{c}") for c in rows.columns], "snapshot_at", "snapshot_kwh")


def energy_since_snapshots(readings: DataFrame, snapshots: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The meter's register after each counted reading, resumed from the newest of
    its ``snapshots`` (meter_id, taken_at, total_energy_kwh) before the reading.

    So a replaced meter goes on from its new register, and a snapshot changes no
    register before it. Readings before a meter's first snapshot start from
    nothing. Returns the columns of ``cumulative_energy`` and ``snapshot_at``.
    """
    rows = with_newest_snapshot(counted_readings(readings), snapshots)
    # Readings that resume from the same snapshot form a register of their own.
    rows = rows.withColumn("_register", F.struct("meter_id", F.coalesce(F.unix_micros("snapshot_at"), F.lit(-(1 << 62))).alias("since")))
    opening = snapshots.select(F.struct("meter_id", F.unix_micros("taken_at").alias("since")).alias("_register"), kwh_to_ukwh("total_energy_kwh").alias("opening_ukwh"))
    registers, _, _ = running_register(rows, EVENT_ORDER, time_chunk(F.col("event_time"), chunk_seconds), opening=opening, key="_register")
    return registers.select(
        "source_file", "arrived_at", "line_no", "meter_id", "event_time", "snapshot_at", ukwh_to_kwh(F.col("register_ukwh")).alias("total_energy_kwh")
    )


def merge_snapshot(opening: DataFrame | None, closing: DataFrame) -> DataFrame:
    """The next snapshot: closing registers, plus the opening rows of meters
    that had no counted row. Returns (meter_id, total_energy_kwh)."""
    closing_kwh = closing.select("meter_id", ukwh_to_kwh(F.col("closing_ukwh")).alias("_closing"))
    if opening is None:
        return closing_kwh.withColumnRenamed("_closing", "total_energy_kwh")
    return (
        opening.select("meter_id", F.col("total_energy_kwh").alias("_opening"))
        .join(closing_kwh, "meter_id", "full_outer")
        .select("meter_id", F.coalesce("_closing", "_opening").alias("total_energy_kwh"))
    )


def energy_snapshot(
    readings: DataFrame,
    opening: DataFrame | None = None,
    order: list[str] = EVENT_ORDER,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Closing register of every meter, idle ones included: the last value
    after its last counted reading, or its opening value. It only needs the
    chunk summaries, not a pass over the rows' registers."""
    rows = counted_readings(readings)
    _, closing, _ = running_register(
        rows,
        order,
        time_chunk(F.col(order[0]), chunk_seconds),
        opening=opening_registers(opening) if opening is not None else None,
    )
    return merge_snapshot(opening, closing)


def daily_registers(
    readings: DataFrame,
    opening: DataFrame | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Per meter and UTC day with counted readings: readings, the register on
    entering the day and after its last reading (kWh), in event-time order.

    Days are unions of the scan's chunks (``chunk_seconds`` must divide a
    day), so this needs only the chunk summaries.
    """
    if 86_400 % chunk_seconds:
        raise ValueError("chunk_seconds must divide a day")
    rows = counted_readings(readings)
    _, _, spans = running_register(
        rows,
        EVENT_ORDER,
        time_chunk(F.col("event_time"), chunk_seconds),
        opening=opening_registers(opening) if opening is not None else None,
    )
    day = F.date_from_unix_date(F.floor(F.col("chunk") * F.lit(chunk_seconds) / F.lit(86_400)).cast("int"))
    return (
        spans.withColumn("day", day)
        .groupBy("meter_id", "day")
        .agg(
            F.sum("rows").alias("readings"),
            ukwh_to_kwh(F.min_by("entry_ukwh", "chunk")).alias("entry_kwh"),
            ukwh_to_kwh(F.max_by("exit_ukwh", "chunk")).alias("closing_kwh"),
        )
    )


def with_opening_energy(readings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Attach each reading's opening register (kWh) from a snapshot, matched by
    exact meter_id; 0.0 for unknown meters and NULL meter_id."""
    snap = snapshot.select("meter_id", F.col("total_energy_kwh").alias("_opening_kwh"))
    return readings.join(snap, "meter_id", "left").withColumn(
        "opening_kwh", F.coalesce(F.col("_opening_kwh"), F.lit(0.0))
    ).drop("_opening_kwh")
