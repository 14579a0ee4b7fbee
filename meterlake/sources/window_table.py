"""One table of window averages that a stream appends to while maintenance
compacts and repairs it.

Dashboards query a view in the catalog. Below it lie two tables: the folder that
the stream appends to, and the newest version that maintenance wrote, which
covers all windows up to some time. The view takes the windows up to that time
from the version and the later ones from the stream. A stream under a watermark
emits windows in order of their ends, so whatever it appends meanwhile lies after
that time: no window is lost, and none is there twice. Publishing a version is one
change of the view, and readers see the old rows until then.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.curation import distinct_rows, latest_delivery_only
from meterlake.operators.repair import apply_repairs, window_repairs
from meterlake.operators.replay import delivered_rows, final_watermark
from meterlake.operators.window_averages import window_averages
from meterlake.schemas import READING_DECIMALS, WINDOW_SCHEMA
from meterlake.sources.tables import DEFAULT_DATABASE, WINDOW_TABLE, drop_table, ensure_database, refresh, register_windows
from meterlake.sources.versions import write_version

_COLUMNS = ", ".join(WINDOW_SCHEMA.names)
_COVERED = re.compile(r"window_end > timestamp_micros\((-?\d+)\)")


class WindowTable:
    """The table ``database``.``name``, with its files below ``root``.

    ``streamed`` is the output folder for the window stream; start that with
    ``exact_decimals`` so that a repair compares like with like. Run one
    maintenance job at a time; the stream and readers need not stop for it.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = WINDOW_TABLE, database: str = DEFAULT_DATABASE):
        self.spark, self.root, self.name, self.database = spark, root.rstrip("/"), name, database
        self.streamed = f"{self.root}/streamed"

    def create(self) -> None:
        """Set the table up, unless it is there already."""
        ensure_database(self.spark, self.database)
        if not self.spark.catalog.tableExists(f"{self.database}.{self.name}"):
            register_windows(self.spark, self.streamed, f"{self.name}_streamed", self.database)
            self.spark.sql(f"CREATE VIEW `{self.database}`.`{self.name}` AS SELECT {_COLUMNS} FROM `{self.database}`.`{self.name}_streamed`")

    def read(self) -> DataFrame:
        """The table's present rows."""
        refresh(self.spark, f"{self.name}_streamed", self.database)
        return self.spark.table(f"`{self.database}`.`{self.name}`")

    def covered_until(self) -> datetime | None:
        """The end of the last window that the newest version covers, or None."""
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{self.database}`.`{self.name}`")
        found = _COVERED.search(description.where("col_name = 'View Text'").first().data_type)
        return datetime.fromtimestamp(int(found[1]) / 1e6, timezone.utc) if found else None

    def _publish(self, rows: DataFrame, until: datetime) -> None:
        """Write ``rows``, all windows up to ``until``, and switch the view to them."""
        folder = write_version(rows.withColumn("day", F.to_date("window_start")), f"{self.root}/compacted", ["day"])
        number = int(folder.rsplit("=", 1)[1])
        version = f"{self.name}_v{number}"
        register_windows(self.spark, folder, version, self.database, by_day=True)
        micros = round(until.timestamp() * 1_000_000)
        self.spark.sql(
            f"ALTER VIEW `{self.database}`.`{self.name}` AS SELECT {_COLUMNS} FROM `{self.database}`.`{version}` "
            f"UNION ALL SELECT {_COLUMNS} FROM `{self.database}`.`{self.name}_streamed` WHERE window_end > timestamp_micros({micros})"
        )
        # Readers may just have looked up the previous version, but hardly the one before.
        drop_table(self.spark, f"{self.name}_v{number - 2}", self.database)

    def _later(self, time: datetime | None) -> datetime | None:
        """The later one of ``time`` (in UTC) and what is covered already."""
        return max(filter(None, [time and time.astimezone(timezone.utc), self.covered_until()]), default=None)

    def compact(self) -> None:
        """Put all windows so far together by UTC day, in few files and without
        repeated rows. Does nothing while there are none."""
        rows = self.read()
        until = self._later(rows.agg(F.max("window_end")).first()[0])
        if until:
            self._publish(distinct_rows(rows.where(F.col("window_end") <= until)), until)

    def repair(self, readings: DataFrame) -> DataFrame:
        """Mend the finished windows by the current files and return what was changed.

        ``readings`` are all rows delivered so far, every version of each file.
        Windows count as finished up to the watermark that the first versions
        give, which are those that the stream reads."""
        seen = delivered_rows(readings).select(F.col("event_time").alias("max_event_time"))
        until = self._later(final_watermark(seen).first()[0])
        stored = self.read().where(F.col("window_end") <= until)
        current = window_averages(latest_delivery_only(readings), exact_decimals=READING_DECIMALS).where(F.col("window_end") <= until)
        repairs = self.spark.read.parquet(write_version(window_repairs(stored, current), f"{self.root}/repairs"))
        if until and not repairs.isEmpty():
            self._publish(apply_repairs(stored, repairs), until)
        return repairs
