"""Headered reading CSV files, read in batch or as a stream.

The header line is skipped whatever its names: fields bind by position to the
fixed reading schema, no schema is inferred. Missing trailing fields are NULL,
extra fields are ignored, a field wholly inside double quotes loses them, and a
number that does not parse is NULL while the rest of the row stays. Numbers
follow the rules for raw lines: ``NaN``, ``Infinity``, ``230d`` or a number with
a leading space are not numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterlake.functions.validation import parse_number

from meterlake.schemas import (
    READING_SCHEMA,
    READINGS_TABLE_SCHEMA,
    SHORT_READING_SCHEMA,
)

# Older than any file can be, so that a file stream skips none for its age.
ANY_AGE = "100000d"

# CSV options shared by readers and writers so that exports read back exactly.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _schema(names: str):
    if names == "canonical":
        return READING_SCHEMA
    if names == "short":
        return SHORT_READING_SCHEMA
    raise ValueError(f"names must be 'canonical' or 'short', not {names!r}")


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema])


def _typed(rows: DataFrame, schema: StructType, with_file: bool = False) -> DataFrame:
    """Text fields as the schema's types."""
    origin = [F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("arrived_at")]
    fields = (F.col(f.name) if f.dataType == StringType() else parse_number(F.col(f.name)).alias(f.name) for f in schema)
    return rows.select(*fields, *origin[: 2 * with_file])


def read_readings(
    spark: SparkSession, path: str, names: str = "canonical", recursive: bool = False
) -> DataFrame:
    """Batch scan of a folder of reading CSV files.

    Files whose base name starts with '_' or '.' (unfinished uploads) are
    skipped. ``recursive`` also reads files in sub-folders.
    """
    reader = spark.read.schema(_as_text(_schema(names))).options(**CSV_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return _typed(reader.csv(path), _schema(names))


def stream_readings(
    spark: SparkSession,
    path: str,
    names: str = "canonical",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
    max_file_age: str = ANY_AGE,
    with_file: bool = False,
) -> DataFrame:
    """The watched landing folder as a stream: each new file is read once.
    ``with_file`` adds source_file and arrived_at, the file's modification time.

    A file rewritten under a name already read is not read again. Files that
    are more than ``max_file_age`` older than the newest one seen are skipped;
    the default skips none.
    """
    reader = (
        spark.readStream.schema(_as_text(_schema(names)))
        .options(**CSV_OPTIONS)
        .option("maxFileAge", max_file_age)
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _typed(reader.csv(path), _schema(names), with_file)


def stream_readings_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """A folder of typed readings Parquet files (nine fields plus source_file,
    line_no, arrived_at) as a stream, one file per delivery.

    Files are taken in order of modification time, so with
    ``max_files_per_trigger=1`` each delivery is one micro-batch.
    """
    reader = spark.readStream.schema(READINGS_TABLE_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
