"""A live board of the fleet: the newest reading of every meter.

The newest of several newest readings is the newest of all, so every micro-batch
only adds the newest reading of each of its meters to the board's table. The
result doesn't depend on how the readings were split into batches, no reading is
too late, and the stream needs no state beside its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.curation import is_meter_id, repaired_meter_id
from meterlake.operators.filtering import keep_where
from meterlake.operators.window_averages import with_event_time
from meterlake.streaming.batch_table import BatchTable
from meterlake.streaming.window_job import DEFAULT_TRIGGER

#: What makes a reading newer than another, most important first; NULL is lowest.
_NEWEST_BY = ["event_time", "arrived_at", "source_file", "line_no", "voltage", "current", "active_power", "power_factor"]


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings with a valid time and a meter id that can be repaired, which then is."""
    timed = with_event_time(readings).withColumn("meter_id", repaired_meter_id())
    return keep_where(timed.select("meter_id", *_NEWEST_BY), is_meter_id(F.col("meter_id")) & F.col("event_time").isNotNull())


def newest_readings(readings: DataFrame) -> DataFrame:
    """The newest reading of each meter."""
    return readings.groupBy("meter_id").agg(F.max(F.struct(*_NEWEST_BY)).alias("newest")).select("meter_id", "newest.*")


def start_fleet_board(readings: DataFrame, board_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keep the board at ``board_path`` current from a stream of readings with
    source_file, line_no and arrived_at. One stream writes a board."""
    board = BatchTable(board_path, newest_readings)

    def add(batch: DataFrame, batch_id: int) -> None:
        board.write(newest_readings(usable_readings(batch)), batch_id)

    writer = readings.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_fleet_board(spark: SparkSession, board_path: str) -> DataFrame | None:
    """One row per meter with its newest reading and ``silent_seconds``, the time
    from then to the newest reading of the fleet. None before the first batch."""
    board = BatchTable(board_path, newest_readings).read(spark)
    if board is None:
        return None
    latest = board.select(F.max("event_time")).scalar()
    silent = F.floor((F.unix_micros(latest) - F.unix_micros("event_time")) / 1_000_000).cast("long")
    return board.select("meter_id", "event_time", "voltage", "current", "active_power", "power_factor", "source_file", "line_no", silent.alias("silent_seconds"))
