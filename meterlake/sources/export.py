"""Writing readings as headered CSV files that the scans and the stream read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.timestamps import batch_label, parse_event_time
from meterlake.schemas import READING_COLUMNS, READING_SCHEMA
from meterlake.sources import files
from meterlake.sources.csv_readings import CSV_OPTIONS
from meterlake.sources.named_files import write_named_files

DEFAULT_ROWS_PER_FILE = 120
HEADER = ",".join(READING_COLUMNS)


def _csv_line() -> Column:
    return F.to_csv(F.struct(*READING_COLUMNS), CSV_OPTIONS).alias("line")


def export_readings_csv(df: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Write the nine reading columns as headered CSV files of at most
    ``rows_per_file`` data rows each into a new folder.

    Files are moved into ``path`` when all are complete, so readers never see a
    half-written file. Text keeps its spaces, quotes and commas and
    doubles are written so that they read back bit-identical.
    """
    if files.exists(df.sparkSession, path):
        raise FileExistsError(path)
    # The upper bits of this id are the partition's number, the lower 33 the row's in it.
    place = F.monotonically_increasing_id()
    number = F.floor(place.bitwiseAND((1 << 33) - 1) / int(rows_per_file))
    name = F.format_string("part-%05d-%06d.csv", F.shiftright(place, 33), number)
    write_named_files(df.select(name.alias("file"), _csv_line()), path, HEADER)


def read_exported_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the fixed reading schema."""
    return (
        spark.read.schema(READING_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .csv(path)
    )


def export_batches_by_label(readings: DataFrame, path: str, staging_path: str) -> DataFrame:
    """Write readings as upload files, one per UTC second of reading time.

    Rows with no valid event time are left out. Each batch label's rows are
    written by one task into ``staging_path``; the finished files are then
    moved to ``path/readings_<label>.csv``. Returns one row per file written:
    batch_label, file_name and rows, counted by reading the files back.
    """
    spark = readings.sparkSession
    name = F.concat(F.lit("readings_"), batch_label(parse_event_time("timestamp")), F.lit(".csv"))
    rows = readings.select(name.alias("file"), _csv_line()).where("file is not null")
    write_named_files(rows.repartition("file").sortWithinPartitions("file"), path, HEADER, staging_path)
    written = (
        spark.read.schema(READING_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .csv(path)
        .select(F.col("_metadata.file_name").alias("file_name"))
    )
    return (
        written.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.regexp_extract("file_name", r"^readings_(.*)\.csv$", 1).alias("batch_label"),
            "file_name",
            "rows",
        )
    )
