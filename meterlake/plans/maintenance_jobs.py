"""Jobs that keep the stored tables in order: a curated readings table, and the
compaction and repair of the window averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.operators.curation import CLEAN_COLUMNS, curate_readings, distinct_rows, latest_delivery_only
from meterlake.operators.repair import apply_repairs, window_repairs
from meterlake.operators.replay import delivered_rows, emitted_windows, final_watermark
from meterlake.operators.window_averages import window_averages
from meterlake.plans import tables
from meterlake.schemas import READING_DECIMALS, READINGS_TABLE_SCHEMA, WINDOW_SCHEMA
from meterlake.session import new_work_dir
from meterlake.sources.versions import newest_version, write_version


def curate(readings: DataFrame, root: str) -> None:
    """Write the clean and the quarantined readings below ``root``, both as the
    next version of one table, so that they change together. The same input
    gives the same rows again."""
    table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_version(curate_readings(readings).withColumn("table", table), root, ["table"])


def _read_curated(spark: SparkSession, root: str) -> DataFrame:
    """Both tables that ``curate`` wrote last; no rows leave no file to tell the schema."""
    schema = StructType(list(READINGS_TABLE_SCHEMA)).add("event_time", "timestamp").add("reason", "string").add("table", "string")
    return spark.read.schema(schema).parquet(newest_version(spark, root))


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """The usable readings that ``curate`` wrote last."""
    return _read_curated(spark, root).where("table = 'clean'").select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The other readings as they were sent, with the reason."""
    return _read_curated(spark, root).where("table = 'quarantine'").select(*READINGS_TABLE_SCHEMA.names, "reason")


def curated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One clean table of all delivered readings."""
    root = new_work_dir(spark, "curated")
    curate(tables.readings(spark, folder), root)
    return read_clean(spark, root)


def compact(windows: DataFrame, root: str) -> DataFrame:
    """Rewrite stored windows by UTC day, in few files and without repeated
    rows, as the next version of the table at ``root``; returns the new rows."""
    rows = distinct_rows(windows.select(*WINDOW_SCHEMA.names))
    written = write_version(rows.withColumn("day", F.to_date("window_start")), root, ["day"])
    return windows.sparkSession.read.schema(WINDOW_SCHEMA).parquet(written).select(*WINDOW_SCHEMA.names)


def compacted_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored window averages after compaction."""
    return compact(tables.window_history(spark, folder), new_work_dir(spark, "compacted"))


def repair(readings: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Mend ``stored`` windows, as a file-per-batch stream left them, by the
    current files. The mended table is the next version at ``root``; the
    repairs are returned. Windows still open in the stream are left alone."""
    seen = delivered_rows(readings).select(F.col("event_time").alias("max_event_time"))
    current = window_averages(latest_delivery_only(readings), exact_decimals=READING_DECIMALS)
    closed = current.where(F.col("window_end") <= final_watermark(seen).scalar())
    repairs = readings.sparkSession.read.parquet(write_version(window_repairs(stored, closed), f"{root}/repairs"))
    write_version(apply_repairs(stored, repairs), f"{root}/windows")
    return repairs


def repaired_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What has to change in the windows a stream of single files has stored."""
    readings, root = tables.readings(spark, folder), new_work_dir(spark, "repair")
    stored = write_version(emitted_windows(readings, exact_decimals=READING_DECIMALS), f"{root}/windows")
    return repair(readings, spark.read.parquet(stored), root)
