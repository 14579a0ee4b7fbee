"""Export jobs writing readings as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import tables
from meterlake.session import new_work_dir
from meterlake.sources.export import (
    DEFAULT_ROWS_PER_FILE,
    export_batches_by_label,
    export_readings_csv,
    read_exported_readings,
)


def export_and_read_back(
    spark: SparkSession, folder: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Export the readings as bounded CSV files and read them back."""
    work = new_work_dir(spark, "export-csv")
    export_readings_csv(tables.readings(spark, folder), f"{work}/csv", rows_per_file)
    return read_exported_readings(spark, f"{work}/csv")


def export_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings as one upload file per UTC second of reading time."""
    work = new_work_dir(spark, "export-labels")
    return export_batches_by_label(
        tables.readings(spark, folder), f"{work}/uploads", f"{work}/staging"
    )
