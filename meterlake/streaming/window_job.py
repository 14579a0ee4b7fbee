"""The streaming window-average job.

Readings arrive as files in a watched folder. Each row's event time is parsed
from its text, a watermark trails the greatest event time seen by the allowed
lateness, and the mean of each metric per (meter, window) is appended to a
Parquet folder once the watermark passes the window's end. Rows whose window
has already closed when their micro-batch runs (window end at or before the
greatest event time of all earlier micro-batches minus the lateness) are
dropped. The checkpoint
keeps the files read, the watermark and the open windows, so a restart adds
no duplicates and loses no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.window_averages import FIVE_MINUTES, window_averages, with_event_time
from meterlake.schemas import LEGACY_WINDOW_METRICS, WINDOW_METRICS
from meterlake.session import list_in_few_tasks, use_utc
from meterlake.sources.csv_readings import stream_readings, stream_readings_table

DEFAULT_TRIGGER = "30 seconds"


def stream_window_averages(
    readings: DataFrame,
    duration: str = FIVE_MINUTES,
    lateness: str = FIVE_MINUTES,
    metrics=WINDOW_METRICS,
    exact_decimals: int | None = None,
) -> DataFrame:
    """Windowed means of a reading stream under an event-time watermark.
    ``exact_decimals`` is that of ``window_averages``."""
    timed = with_event_time(readings).withWatermark("event_time", lateness)
    return window_averages(timed, duration, metrics, exact_decimals=exact_decimals)


def write_windows(
    aggregates: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    retention: str | None = None,
) -> StreamingQuery:
    """Append finalized windows to a Parquet folder.

    ``available_now`` processes what is present and stops (for backfills and
    tests); otherwise a micro-batch runs every ``trigger`` until stopped.
    Readers no longer see files older than ``retention`` (such as '7 days'), if
    it is given; set it only where another table takes the windows over.
    """
    writer = (
        aggregates.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if retention:
        writer = writer.option("retention", retention)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_window_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    source: str = "csv",
    names: str = "canonical",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
    legacy_layout: bool = False,
    duration: str = FIVE_MINUTES,
    lateness: str = FIVE_MINUTES,
    state_partitions: int | None = None,
    exact_decimals: int | None = None,
    retention: str | None = None,
) -> StreamingQuery:
    """Start the job on a watched folder of CSV files (``source="csv"``) or of
    typed readings Parquet files (``source="table"``).

    ``legacy_layout`` writes the older seven columns without the reactive-power
    mean. ``state_partitions`` fixes the number of state partitions; it is
    stored in the checkpoint at the first start and cannot change afterwards.
    ``exact_decimals`` gives means that do not depend on how rows were batched,
    as tables need that are repaired later; ``retention`` is that of ``write_windows``.
    The job sets these on the session (``spark.sql.shuffle.partitions``,
    ``spark.sql.streaming.statefulOperator.allowMultiple`` and
    ``spark.sql.sources.parallelPartitionDiscovery.parallelism``); run it in a
    session of its own, as ``spark-submit`` does.
    """
    use_utc(spark)
    list_in_few_tasks(spark)
    # The job has one stateful operator, so late rows are judged against the
    # watermark of all earlier micro-batches, not the one before those (which
    # Spark uses only to let several stateful operators be chained).
    spark.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", int(state_partitions))
    if source == "csv":
        readings = stream_readings(spark, input_path, names, max_files_per_trigger, recursive)
        if names == "short":
            readings = readings.toDF(*WINDOW_INPUT_COLUMNS)
    elif source == "table":
        readings = stream_readings_table(spark, input_path, max_files_per_trigger)
    else:
        raise ValueError(f"source must be 'csv' or 'table', not {source!r}")
    metrics = LEGACY_WINDOW_METRICS if legacy_layout else WINDOW_METRICS
    aggregates = stream_window_averages(readings, duration, lateness, metrics, exact_decimals)
    return write_windows(aggregates, output_path, checkpoint, trigger, available_now, retention)


# Canonical names bound by position when files were read under the short names.
WINDOW_INPUT_COLUMNS = [
    "meter_id",
    "timestamp",
    "voltage",
    "current",
    "active_power",
    "reactive_power",
    "frequency",
    "power_factor",
    "total_energy_kwh",
]


def open_windows(spark: SparkSession, checkpoint: str, metrics=WINDOW_METRICS) -> DataFrame:
    """The windows a stopped stream still holds open, read from its state.

    Spark's state data source returns, for the last committed micro-batch,
    each open (window, meter_id) with the running sum and count of every
    metric; the means follow from those. These are the groups the sink will
    only show once later data moves the watermark past their end.
    """
    state = spark.read.format("statestore").load(checkpoint)
    buffers = ", ".join(f"s{i}: double, c{i}: bigint" for i in range(len(metrics)))
    value = F.col("value").cast(f"struct<{buffers}>")
    return state.select(
        F.col("key.meter_id").alias("meter_id"),
        F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"),
        *[F.try_divide(value[f"s{i}"], value[f"c{i}"].cast("double")).alias(name) for i, (name, _) in enumerate(metrics)],
    )


def await_done(query: StreamingQuery, timeout_seconds: float) -> None:
    """Wait for an ``available_now`` run to finish; fail loudly otherwise."""
    finished = query.awaitTermination(timeout_seconds)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_seconds} s")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
