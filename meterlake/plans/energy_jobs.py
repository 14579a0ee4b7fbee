"""Energy register jobs over the readings table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.timestamps import parse_event_time
from meterlake.operators.energy import cumulative_energy, energy_since_snapshots, energy_snapshot, with_opening_energy
from meterlake.plans import tables
from meterlake.session import new_work_dir
from meterlake.sources.register_store import RegisterStore
from meterlake.sources.tables import ENERGY_DATABASE, SNAPSHOT_TABLE, ensure_database, register_snapshot

# The day boundary at which the daily roll-over closes day one.
ROLLOVER_INSTANT = datetime(2026, 3, 3, tzinfo=timezone.utc)


def register_from_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's register over the readings, starting from nothing."""
    return cumulative_energy(tables.readings(spark, folder))


def register_resumed(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's register, resuming from the saved opening registers."""
    return cumulative_energy(tables.readings(spark, folder), tables.energy_registers(spark, folder))


def register_since_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's register, resumed from the newest snapshot before the reading."""
    return energy_since_snapshots(tables.readings(spark, folder), tables.read_table(spark, folder, "register_snapshots"))


def late_register_corrections(spark: SparkSession, folder: str, boundary: datetime = ROLLOVER_INSTANT) -> DataFrame:
    """Store the registers of all readings that had arrived by ``boundary``, then
    bring them up to date with the others; returns the corrected ones."""
    store = RegisterStore(spark, new_work_dir(spark, "register-store"))
    readings, opening = tables.readings(spark, folder), tables.energy_registers(spark, folder)
    cut = F.lit(boundary).cast("timestamp")
    store.update(readings.where(F.col("arrived_at") < cut), opening)
    return store.update(readings.where(F.col("arrived_at") >= cut), opening)


def save_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Write a snapshot to a new folder ``path`` and return it as written."""
    snapshot.write.mode("errorifexists").parquet(path)
    return snapshot.sparkSession.read.parquet(path)


def publish_snapshot(spark: SparkSession, snapshot: DataFrame, work: str) -> DataFrame:
    """Save a snapshot and make it the energy-register table, replacing the
    previous table (whose files stay where they were)."""
    save_snapshot(snapshot, f"{work}/energy_registers")
    ensure_database(spark, ENERGY_DATABASE, f"{work}/warehouse")
    register_snapshot(spark, f"{work}/energy_registers")
    return spark.table(f"{ENERGY_DATABASE}.{SNAPSHOT_TABLE}")


def closing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Closing register of every meter, saved as the next opening snapshot."""
    work = new_work_dir(spark, "energy-snapshot")
    snap = energy_snapshot(tables.readings(spark, folder), tables.energy_registers(spark, folder))
    return publish_snapshot(spark, snap, work)


def opening_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with its meter's opening register."""
    joined = with_opening_energy(tables.readings(spark, folder), tables.energy_registers(spark, folder))
    return joined.select("source_file", "arrived_at", "line_no", "meter_id", "opening_kwh")


def daily_rollover(spark: SparkSession, folder: str, boundary: datetime = ROLLOVER_INSTANT) -> DataFrame:
    """Close day one into a saved snapshot and resume day two from it.

    Because registers are ordered by event time, the result equals one pass
    over both days.
    """
    work = new_work_dir(spark, "energy-rollover")
    readings = tables.readings(spark, folder)
    et = parse_event_time("timestamp")
    cut = F.lit(boundary).cast("timestamp")
    day_one = readings.where(et < cut)
    day_two = readings.where(et >= cut)
    first = save_snapshot(
        energy_snapshot(day_one, tables.energy_registers(spark, folder)), f"{work}/day_one"
    )
    return save_snapshot(energy_snapshot(day_two, first), f"{work}/day_two")
