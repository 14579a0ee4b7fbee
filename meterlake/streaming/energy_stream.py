"""Energy registers kept over a reading stream.

Every micro-batch continues each meter's register from where the previous
batch left it. The rows of batch N go to ``<output>/batch_id=N``, each with its
meter's closing register, and the registers that the batch changed are read from
there into a table inside the checkpoint folder (see ``batch_table``). A batch
run again after a failure starts from the registers before it and overwrites its
outputs, so the result is exactly once, and a restart from the checkpoint resumes
from the last committed registers.

Within a batch, rows are taken per meter in delivery order (arrived_at,
source_file), then event time and line number, and the register is computed
with the chunked scan of ``operators.energy``. A chunk is one file's rows of one
minute, so a meter that sends a large share of a batch is still spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.measures import ukwh_to_kwh
from meterlake.operators.energy import DELIVERY_ORDER, counted_readings, opening_registers, running_register, time_chunk
from meterlake.streaming.batch_table import BatchTable

_BATCH = "batch_id="
_DELIVERED = ["source_file", "arrived_at", "line_no", "meter_id"]
DEFAULT_CHUNK_SECONDS = 60


def delivery_chunk(chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """The chunk of a row in delivery order: its arrival, its file and the
    ``chunk_seconds`` interval of its event time."""
    return F.struct("arrived_at", "source_file", time_chunk(F.col("event_time"), chunk_seconds).alias("interval"))


def newest_registers(registers: DataFrame) -> DataFrame:
    """The register that the last batch gave each meter."""
    newest = F.max(F.struct("batch_id", "total_energy_kwh")).alias("newest")
    return registers.groupBy("meter_id").agg(newest).select("meter_id", "newest.*")


def register_table(checkpoint: str) -> BatchTable:
    """The table in which the stream keeps the registers."""
    return BatchTable(f"{checkpoint.rstrip('/')}/registers", newest_registers)


class RegisterBatches:
    """The ``foreachBatch`` function of the energy-register stream."""

    def __init__(self, output_path: str, registers: BatchTable, opening: DataFrame | None = None, chunk_seconds: int = DEFAULT_CHUNK_SECONDS):
        self.output_path, self.registers, self.opening, self.chunk_seconds = output_path, registers, opening, chunk_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = self.registers.read(spark, before=batch_id)
        first = previous is None
        if first:
            previous = self.opening
        rows, _, _ = running_register(
            counted_readings(batch),
            DELIVERY_ORDER,
            delivery_chunk(self.chunk_seconds),
            opening=opening_registers(previous) if previous is not None else None,
            with_closing=True,
        )
        kwh = {name: ukwh_to_kwh(F.col(source)) for name, source in (("total_energy_kwh", "register_ukwh"), ("closing_kwh", "closing_ukwh"))}
        folder = f"{self.output_path}/{_BATCH}{batch_id}"
        rows.select(*_DELIVERED, *[value.alias(name) for name, value in kwh.items()]).write.mode("overwrite").parquet(folder)
        written = spark.read.parquet(folder)
        changed = written.groupBy("meter_id").agg(F.first("closing_kwh").alias("total_energy_kwh"))
        changed = changed.select("meter_id", F.lit(batch_id).alias("batch_id"), "total_energy_kwh")
        if first and previous is not None:
            opened = previous.select("meter_id", F.lit(-1).alias("batch_id"), "total_energy_kwh")
            changed = newest_registers(changed.union(opened))
        self.registers.write(changed, batch_id)


def start_energy_stream(
    readings: DataFrame,
    output_path: str,
    checkpoint: str,
    opening: DataFrame | None = None,
    trigger: str = "30 seconds",
    available_now: bool = False,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> StreamingQuery:
    """Start the register stream over a readings stream with source_file,
    arrived_at and line_no. ``opening`` is the saved snapshot (meter_id,
    total_energy_kwh) used before the first batch."""
    sink = RegisterBatches(output_path, register_table(checkpoint), opening, chunk_seconds)
    writer = readings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_register_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """All rows the stream has written."""
    return spark.read.parquet(output_path).select(*_DELIVERED, "total_energy_kwh")


def latest_snapshot(spark: SparkSession, checkpoint: str, opening: DataFrame | None = None) -> DataFrame | None:
    """The register table after the last processed batch (the opening
    snapshot if none ran): one row per meter, usable as the next opening."""
    registers = register_table(checkpoint).read(spark)
    return opening if registers is None else registers.select("meter_id", "total_energy_kwh")
