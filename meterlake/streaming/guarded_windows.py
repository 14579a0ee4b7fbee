"""The window-average job for fleets whose readings can't all be trusted to come
in time: it keeps what it does not count.

Spark's own watermark drops late readings without a trace, and a single clock that
runs a year ahead moves it past every open window. This job averages the same
windows under the same lateness, but

* readings whose window has closed go to a side table, with how late they were;
* readings dated well after their file arrived go there too, and don't move the
  watermark.

What a micro-batch needs from the ones before it is the sums of the open windows
and the greatest event time. Both are written beside the results after every
batch; a batch that runs again after a failure starts from the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.window_averages import with_event_time
from meterlake.schemas import WINDOW_METRICS
from meterlake.session import list_in_few_tasks
from meterlake.sources import files
from meterlake.streaming.batch_table import BatchTable
from meterlake.streaming.window_job import DEFAULT_TRIGGER

_SECOND = 1_000_000
_WINDOW = 300 * _SECOND
LATE, AHEAD = "late", "ahead"

_SUMS = [f"{part}_{source}" for _, source in WINDOW_METRICS for part in ("sum", "count")]


def _in_window(readings: DataFrame) -> DataFrame:
    """Readings with ``event_time`` and ``window_end``, in microseconds."""
    end = (F.floor(F.unix_micros("event_time") / _WINDOW) + 1) * _WINDOW
    return with_event_time(readings).withColumn("window_end", end.cast("long"))


def _is(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


class GuardedWindows:
    """The ``foreachBatch`` function of the job. Below ``path`` it keeps the tables
    ``windows`` and ``set_aside`` and the sums of open windows. Without
    ``most_ahead_seconds`` no reading is ahead; with it, readings need ``arrived_at``."""

    def __init__(self, path: str, lateness_seconds: int = 300, most_ahead_seconds: int | None = None):
        self.windows = BatchTable(f"{path}/windows", lambda rows: rows)
        self.set_aside = BatchTable(f"{path}/set_aside", lambda rows: rows)
        self.open, self.written = f"{path}/open", []
        #: The greatest event time after the last batch of this run.
        self.latest: dict[int, int | None] = {}
        self.lateness, self.most_ahead = lateness_seconds * _SECOND, most_ahead_seconds

    def _watermark(self, latest: int | None) -> Column:
        return F.lit(None if latest is None else latest - self.lateness).cast("long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        readings = _in_window(batch).persist()
        try:
            self._apply(readings, batch_id)
        finally:
            readings.unpersist()

    def _apply(self, readings: DataFrame, batch_id: int) -> None:
        spark = readings.sparkSession
        earlier = next((n for n in files.finished_numbers(spark, self.open, "batch=") if n < batch_id), None)
        state = None if earlier is None else spark.read.parquet(f"{self.open}/batch={earlier}")
        seen = self.latest.get(earlier) or (state.agg(F.max("latest")).first()[0] if state is not None else None)

        closed = self._watermark(seen)
        ahead = F.lit(False)
        if self.most_ahead is not None:
            ahead = _is(F.unix_micros("event_time") > F.unix_micros("arrived_at") + self.most_ahead * _SECOND)
        reason = F.when(ahead, AHEAD).when(_is(F.col("window_end") <= closed), LATE)
        readings = readings.withColumn("reason", reason)
        behind = F.when(F.col("reason") == LATE, F.floor((closed - F.col("window_end")) / _SECOND))
        aside = readings.where("reason is not null").withColumn("late_seconds", behind.cast("long")).drop("window_end")
        newest, n_aside = readings.agg(F.max(F.when(~ahead, F.unix_micros("event_time"))), F.count("reason")).first()
        if n_aside or not batch_id:
            self.set_aside.write(aside, batch_id)
        latest = max((t for t in (seen, newest) if t is not None), default=None)
        sums = [part for _, s in WINDOW_METRICS for part in (F.sum(s).alias(f"sum_{s}"), F.count(s).alias(f"count_{s}"))]
        counted = readings.where("reason is null and event_time is not null").groupBy("meter_id", "window_end").agg(*sums)
        if state is not None:
            counted = counted.unionByName(state.where("window_end is not null").drop("latest"))
            counted = counted.groupBy("meter_id", "window_end").agg(*[F.sum(c).alias(c) for c in _SUMS])
        finished = _is(F.col("window_end") <= self._watermark(latest))
        if latest != seen or not batch_id:
            self.windows.write(_means(counted.where(finished)), batch_id)
        # The row without a window keeps the greatest event time when no window is open.
        no_window = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in counted.schema])
        still_open = counted.where(~finished).unionByName(no_window)
        still_open.withColumn("latest", F.lit(latest).cast("long")).write.mode("overwrite").parquet(f"{self.open}/batch={batch_id}")
        self.latest = {batch_id: latest}
        self.written.append(f"{self.open}/batch={batch_id}")
        # A failed batch starts from the one before it; what this run wrote earlier is done with.
        while len(self.written) > 2:
            files.remove(spark, self.written.pop(0))


def _means(sums: DataFrame) -> DataFrame:
    start, end = F.timestamp_micros(F.col("window_end") - _WINDOW), F.timestamp_micros("window_end")
    means = [F.try_divide(f"sum_{source}", F.col(f"count_{source}").cast("double")).alias(name) for name, source in WINDOW_METRICS]
    return sums.select("meter_id", start.alias("window_start"), end.alias("window_end"), *means)


def start_guarded_windows(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    lateness_seconds: int = 300,
    most_ahead_seconds: int | None = None,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Average a stream of readings into the tables below ``path``. The job limits the
    session's ``spark.sql.sources.parallelPartitionDiscovery.parallelism``."""
    list_in_few_tasks(readings.sparkSession)
    sink = GuardedWindows(path, lateness_seconds, most_ahead_seconds)
    writer = readings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_guarded_windows(spark: SparkSession, path: str) -> DataFrame | None:
    """The finished windows so far; None before the first batch."""
    return GuardedWindows(path).windows.read(spark)


def read_set_aside(spark: SparkSession, path: str) -> DataFrame | None:
    """The readings that count in no window though they have a valid time, as sent,
    with ``event_time``, the ``reason`` ('late' or 'ahead') and, for late ones,
    ``late_seconds`` from the end of their window to the watermark."""
    return GuardedWindows(path).set_aside.read(spark)
