"""Window averages that follow re-uploaded files.

Collectors upload some files again, with other readings. The averages are kept
here as sums and counts, so that the readings of an outdated version can be taken
off again: a new version adds its own sums to the windows it touches and subtracts
those of the version before. Windows that no delivery touches are not computed
again, and none is ever closed, so no reading is too late.

Three tables lie below the table's path: ``windows`` with signed changes of sums
and counts, ``files`` with the newest version of each file, and ``contributions``
with what each version added, by day of arrival. A micro-batch looks up only the
days on which the versions that it replaces arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.window_averages import with_event_time
from meterlake.schemas import READING_DECIMALS, WINDOW_METRICS
from meterlake.sources import files
from meterlake.streaming.batch_table import BatchTable
from meterlake.streaming.window_job import DEFAULT_TRIGGER

_WINDOW_MICROS = 300 * 1_000_000
_DELIVERY, _WINDOW = ["source_file", "arrived_at"], ["meter_id", "window_start"]
_SUMS = ["readings", *[f"{part}_{source}" for _, source in WINDOW_METRICS for part in ("sum", "count")]]


def window_sums(readings: DataFrame) -> DataFrame:
    """What each delivery adds to each five-minute window: its number of readings,
    and the exact sum and count of every measure. Readings without a valid time are
    those of a NULL window, so that every delivery has a row."""
    start = F.timestamp_micros(F.floor(F.unix_micros("event_time") / _WINDOW_MICROS) * _WINDOW_MICROS)
    units = {source: F.round(F.col(source) * 10**READING_DECIMALS).cast("long") for _, source in WINDOW_METRICS}
    sums = [part for s, u in units.items() for part in (F.coalesce(F.sum(u), F.lit(0)).alias(f"sum_{s}"), F.count(u).alias(f"count_{s}"))]
    timed = with_event_time(readings).withColumn("window_start", start)
    return timed.groupBy(*_DELIVERY, *_WINDOW).agg(F.count("*").alias("readings"), *sums)


def merge_changes(changes: DataFrame) -> DataFrame:
    """Signed changes of windows, added up."""
    return changes.groupBy(*_WINDOW).agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("updated_at").alias("updated_at"))


def newest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("source_file").agg(F.max("arrived_at").alias("arrived_at"))


class WindowCorrections:
    """The ``foreachBatch`` function of the stream. Versions of a file count in the
    order of ``arrived_at``; one that is older than what is known is ignored."""

    def __init__(self, path: str):
        self.windows = BatchTable(f"{path}/windows", merge_changes)
        self.files = BatchTable(f"{path}/files", newest_versions)
        self.contributions = f"{path}/contributions"

    def _stored(self, versions: DataFrame, batch_id: int) -> DataFrame | None:
        """What ``versions`` have added in earlier batches."""
        spark = versions.sparkSession
        days = [f"{self.contributions}/day={r.day}" for r in versions.select(F.to_date("arrived_at").alias("day")).distinct().collect()]
        days = [day for day in days if files.exists(spark, day)]
        if not days:
            return None
        rows = spark.read.option("basePath", self.contributions).parquet(*days).where(F.col("batch") < batch_id)
        return rows.join(versions, _DELIVERY, "left_semi").select(*_DELIVERY, *_WINDOW, *_SUMS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        added = window_sums(batch).persist()
        try:
            self._apply(added, batch_id)
        finally:
            added.unpersist()

    def _apply(self, added: DataFrame, batch_id: int) -> None:
        spark = added.sparkSession
        versions = added.select(*_DELIVERY).distinct()
        known = self.files.partial_rows(spark, before=batch_id)
        every = added
        if known is not None:
            known = newest_versions(known.join(versions, "source_file", "left_semi")).persist()
            added = added.join(known.select("source_file", F.col("arrived_at").alias("_known")), "source_file", "left")
            added = added.where("_known is null or arrived_at >= _known").drop("_known")
            stored = self._stored(known, batch_id)
            every = added if stored is None else added.unionByName(stored)
            versions = added.select(*_DELIVERY).union(known.select(*_DELIVERY)).distinct()
        following = F.lead("arrived_at").over(Window.partitionBy("source_file").orderBy("arrived_at"))
        replaced = versions.withColumn("updated_at", following).where("updated_at is not null")
        taken_off = every.join(replaced, _DELIVERY).select(*_WINDOW, *[(-F.col(c)).alias(c) for c in _SUMS], "updated_at")
        changes = added.select(*_WINDOW, *_SUMS, F.col("arrived_at").alias("updated_at")).unionByName(taken_off)

        by_day = added.withColumns({"day": F.to_date("arrived_at"), "batch": F.lit(batch_id)})
        by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(self.contributions)
        self.windows.write(merge_changes(changes), batch_id)
        self.files.write(newest_versions(versions), batch_id)
        if known is not None:
            known.unpersist()


def start_corrected_windows(readings: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keep the table at ``path`` current from a stream of readings with source_file
    and arrived_at, where each version of a file arrives once."""
    writer = readings.writeStream.foreachBatch(WindowCorrections(path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_corrected_windows(spark: SparkSession, path: str) -> DataFrame | None:
    """The averages of all windows that have readings at present, with their number
    and ``updated_at``, the arrival of the last file that changed the window. None
    before the first batch."""
    windows = BatchTable(f"{path}/windows", merge_changes).read(spark)
    if windows is None:
        return None
    unit = float(10**READING_DECIMALS)
    means = [F.try_divide(F.col(f"sum_{s}").cast("double"), F.col(f"count_{s}") * F.lit(unit)).alias(name) for name, s in WINDOW_METRICS]
    end = (F.col("window_start") + F.expr("interval 5 minutes")).alias("window_end")
    return windows.where("readings > 0 and window_start is not null").select(*_WINDOW, end, *means, "readings", "updated_at")
