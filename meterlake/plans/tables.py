"""Reading the input tables of a folder."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meter_readings")


def window_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "window_history")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_lines")


def energy_registers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "energy_registers").select("meter_id", "total_energy_kwh")


def sensor_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_samples")
