"""The aggregate table's Parquet folder."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import WINDOW_SCHEMA


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read window aggregates with the declared eight-column schema.

    Older files written without ``avg_reactive_power`` read with that column
    NULL. Point it at the folder, never a glob of part files: for a stream
    sink's folder Spark then reads only committed files.
    """
    return spark.read.schema(WINDOW_SCHEMA).parquet(path)
