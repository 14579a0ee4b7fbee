"""Row-level data quality for typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.timestamps import is_iso_datetime

REASON_NO_METER = "no_meter"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def first_delivery_only(readings: DataFrame) -> DataFrame:
    """Rows of the first delivery of each source file; later re-uploads of the
    same file are removed whatever their content, as a file stream reads each
    file once.

    The earliest arrival per file is a partial aggregate, and the rows are kept
    with a semi join on (source_file, arrived_at), so a very large file is never
    gathered into one task.
    """
    firsts = readings.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    return readings.join(firsts, ["source_file", "arrived_at"], "left_semi").select(*readings.columns)


def quarantine_reason() -> Column:
    """The first rule a typed reading breaks that would lose or misgroup it in
    the window aggregation, or NULL. Measures may be NULL without failing."""
    return F.when(F.col("meter_id").isNull(), F.lit(REASON_NO_METER)).when(
        ~is_iso_datetime("timestamp"), F.lit(REASON_BAD_TIMESTAMP)
    )


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: clean rows unchanged; quarantined rows as
    source_file, line_no, arrived_at, meter_id, timestamp and reason."""
    tagged = readings.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).select(*readings.columns)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "arrived_at", "meter_id", "timestamp", "reason"
    )
    return clean, quarantined
