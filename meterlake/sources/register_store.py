"""Stored energy registers that stay right when readings come late.

A late reading changes the registers of its meter from then on. The registers are
stored by UTC day, and every update writes a version with the days since its
earliest new reading only; of each day the newest version counts. The register
that a meter brings into those days comes from a small table of its closing
registers per day, so earlier days are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import ukwh_to_kwh
from meterlake.operators.energy import EVENT_ORDER, counted_readings, opening_registers, running_register, time_chunk
from meterlake.sources import files
from meterlake.sources.versions import write_version

#: Rows that are equal in everything else keep the order in which they were stored.
_ORDER = [*EVENT_ORDER, "update", "place"]
_ROW = [*_ORDER, "meter_id", "increment_ukwh", "register_ukwh"]
CORRECTION_SCHEMA = (
    "source_file string, arrived_at timestamp, line_no int, meter_id string, event_time timestamp, stored_kwh double, corrected_kwh double"
)


class RegisterStore:
    """Registers per reading below ``root``, for one updating job at a time. Readers
    see the registers before an update until it is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows, self.closings = spark, f"{root}/rows", f"{root}/closings"

    def _days(self, table: str, first: int | None = None, before: int | None = None) -> DataFrame | None:
        """The newest version of each day, numbered from the epoch, in a range."""
        newest: dict[int, str] = {}
        for version in files.finished_numbers(self.spark, table, "version="):
            for day in files.numbers(self.spark, f"{table}/version={version}", "day="):
                newest.setdefault(day, f"{table}/version={version}/day={day}")
        paths = [path for day, path in newest.items() if (first is None or day >= first) and (before is None or day < before)]
        return self.spark.read.parquet(*paths) if paths else None

    def _closings_before(self, day: int) -> DataFrame | None:
        """The last register of each meter before a day, in micro-kWh. What earlier
        updates have left to sum up is done first."""
        done = set(files.finished_numbers(self.spark, self.closings, "version="))
        for version in sorted(set(files.finished_numbers(self.spark, self.rows, "version=")) - done):
            rows = self.spark.read.parquet(f"{self.rows}/version={version}")
            last = rows.groupBy("meter_id", "day").agg(F.max_by("register_ukwh", F.struct(*_ORDER)).alias("closing_ukwh"))
            last.withColumn("on_day", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{self.closings}/version={version}")
        closings = self._days(self.closings, before=day)
        return None if closings is None else closings.groupBy("meter_id").agg(F.max_by("closing_ukwh", "on_day").alias("opening_ukwh"))

    def read(self) -> DataFrame | None:
        """The register after each stored reading; None before the first update."""
        rows = self._days(self.rows)
        kwh = ukwh_to_kwh(F.col("register_ukwh")).alias("total_energy_kwh")
        return None if rows is None else rows.select("source_file", "arrived_at", "line_no", "meter_id", "event_time", kwh)

    def update(self, readings: DataFrame, opening: DataFrame | None = None) -> DataFrame:
        """Add the registers of new ``readings`` and correct the stored ones after them.

        ``opening`` is the snapshot from which meters start that have no earlier
        reading. Returns the corrections: every reading whose stored register has
        changed, with ``stored_kwh`` and ``corrected_kwh``. A reading dated long ago
        takes a pass over all days since.
        """
        number = F.unix_date(F.to_date("event_time"))
        new = counted_readings(readings)
        first = new.agg(F.min(number)).first()[0]
        if first is None:
            return self.spark.createDataFrame([], CORRECTION_SCHEMA)
        update = next(iter(files.numbers(self.spark, self.rows, "version=")), 0) + 1
        rows = new.withColumns({"update": F.lit(update), "place": F.monotonically_increasing_id(), "stored_ukwh": F.lit(None).cast("long")})
        stored = self._days(self.rows, first)
        if stored is not None:
            rows = rows.unionByName(stored.select(*_ROW).withColumnRenamed("register_ukwh", "stored_ukwh"))
        start = self._closings_before(first)
        if opening is not None:
            known = opening_registers(opening)
            start = known if start is None else start.union(known.join(start, "meter_id", "left_anti"))
        registers, _, _ = running_register(rows, _ORDER, time_chunk(F.col("event_time")), opening=start)
        folder = write_version(registers.withColumn("day", number), self.rows, ["day"])
        changed = self.spark.read.parquet(folder).where("stored_ukwh <> register_ukwh")
        kwh = [ukwh_to_kwh(F.col(f"{source}_ukwh")).alias(f"{name}_kwh") for source, name in (("stored", "stored"), ("register", "corrected"))]
        return changed.select("source_file", "arrived_at", "line_no", "meter_id", "event_time", *kwh)
