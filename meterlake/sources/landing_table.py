"""The readings of landing folders whose files come and are overwritten.

Every load adds one folder with the rows of the files that changed since the
last one: readings, bad lines, and which version of each file was read. Older
folders are never written again. Readers leave out the rows of file versions
that a later load replaced, so readings and bad lines of an overwritten file
change together, at the moment when the load is complete. A load that fails
leaves both tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.schemas import READINGS_TABLE_SCHEMA
from meterlake.session import new_work_dir
from meterlake.sources import files
from meterlake.sources.raw_lines import base_name, classified_readings
from meterlake.sources.versions import write_version

_SCHEMA = StructType(list(READINGS_TABLE_SCHEMA)).add("reason", "string").add("line", "string").add("kind", "string")
_VERSION = ["source_file", "arrived_at"]


def _loaded(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The rows of one kind ('reading', 'bad_line' or 'file') from all finished loads."""
    folders = [f"{root}/version={n}" for n in files.finished_numbers(spark, root, "version=")]
    rows = spark.read.schema(_SCHEMA).option("basePath", root).parquet(*folders) if folders else spark.createDataFrame([], _SCHEMA)
    return rows.where(F.col("kind") == kind).select(*_SCHEMA.names)


def _newest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("source_file").agg(F.max("arrived_at").alias("newest"))


def load_changed_files(lines: DataFrame, root: str) -> int:
    """Load the files of ``lines`` (file_name, line_no, line, modified_at) that are
    new or newer than at the last load into the tables at ``root``; returns their
    number. Of several versions of a file the newest counts. Files whose name
    starts with '_' are still being written and wait."""
    spark = lines.sparkSession
    offered = lines.where(~base_name(F.col("file_name")).startswith("_")).select(F.col("file_name").alias("source_file"), F.col("modified_at").alias("arrived_at"))
    known = _newest(_loaded(spark, root, "file")).withColumnRenamed("newest", "known")
    fresh = _newest(offered).join(known, "source_file", "left").where("known is null or newest > known")
    path = new_work_dir(spark, "changed-files")
    fresh.select("source_file", F.col("newest").alias("arrived_at")).write.parquet(path)
    changed = spark.read.parquet(path)
    count = changed.count()
    if count:
        wanted = changed.select(F.col("source_file").alias("file_name"), F.col("arrived_at").alias("modified_at"))
        rows = classified_readings(lines.join(wanted, ["file_name", "modified_at"], "left_semi"))
        good = F.col("reason").isNull()
        rows = rows.withColumns({"line": F.when(~good, F.col("line")), "kind": F.when(good, "reading").otherwise("bad_line")})
        write_version(rows.unionByName(changed.withColumn("kind", F.lit("file")), allowMissingColumns=True), root, ["kind"])
    return count


def _current(spark: SparkSession, root: str, kind: str) -> DataFrame:
    versions = _loaded(spark, root, "file")
    replaced = versions.join(_newest(versions), "source_file").where("arrived_at < newest").select(*_VERSION)
    return _loaded(spark, root, kind).join(replaced, _VERSION, "left_anti")


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """The valid readings of every file's newest version."""
    return _current(spark, root, "reading").select(*READINGS_TABLE_SCHEMA.names)


def read_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """The other data lines of every file's newest version, with the first rule each breaks."""
    return _current(spark, root, "bad_line").select(F.col("source_file").alias("file_name"), "line_no", "reason", "line")
