"""Making one clean table of delivered readings: current file versions, repaired
meter ids, typed times and no repeated rows."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.timestamps import parse_event_time
from meterlake.schemas import MEASURE_COLUMNS

REASON_BAD_METER = "bad_meter"
REASON_BAD_TIMESTAMP = "bad_timestamp"

CLEAN_COLUMNS = ["meter_id", "event_time", *MEASURE_COLUMNS, "source_file", "line_no", "arrived_at"]


def repaired_meter_id(column: str = "meter_id") -> Column:
    """The id without spaces around it, a-z in upper case and '-' for '_'."""
    return F.translate(F.trim(F.col(column)), f"{ascii_lowercase}_", f"{ascii_uppercase}-")


def is_meter_id(meter_id: Column) -> Column:
    """Whether an id is 'MTR-' and at least five digits; false if it is NULL."""
    return F.coalesce(meter_id.rlike(r"^MTR-[0-9]{5,}\z"), F.lit(False))


def latest_delivery_only(readings: DataFrame) -> DataFrame:
    """Rows of the last delivery of each source file, as an upload overwrites the
    file of the same name."""
    last = readings.groupBy("source_file").agg(F.max("arrived_at").alias("arrived_at"))
    return readings.join(last, ["source_file", "arrived_at"], "left_semi").select(*readings.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` with rows that are equal in all columns once. Doubles keep their
    bits: Spark's own ``distinct`` turns -0.0 into 0.0."""
    doubles = [name for name, kind in df.dtypes if kind == "double"]
    copied = df.select("*", *[F.col(c).alias(f"_{c}") for c in doubles]).dropDuplicates(df.columns)
    return copied.select(*[F.col(f"_{c}").alias(c) if c in doubles else F.col(c) for c in df.columns])


def curate_readings(readings: DataFrame) -> DataFrame:
    """Every row of the files' current versions once, with ``reason``: NULL for
    a usable row, which has its repaired ``meter_id`` and an ``event_time``.
    The others keep ``meter_id`` as sent; a bad meter is named before a bad time.
    """
    rows = distinct_rows(latest_delivery_only(readings)).withColumns(
        {"_repaired": repaired_meter_id(), "event_time": parse_event_time("timestamp")}
    )
    reason = F.when(~is_meter_id(F.col("_repaired")), REASON_BAD_METER).when(F.col("event_time").isNull(), REASON_BAD_TIMESTAMP)
    rows = rows.withColumn("reason", reason)
    meter = F.when(F.col("reason").isNull(), F.col("_repaired")).otherwise(F.col("meter_id"))
    return rows.withColumn("meter_id", meter).drop("_repaired")
