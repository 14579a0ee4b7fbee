"""Tables that a stream keeps current, readable while it runs.

Each micro-batch writes what it adds as partial rows into a folder of its own,
and reading merges the partial rows of all batches: the newest reading per meter,
for example, or the sum of counts. Every tenth batch writes one folder for the
last ten, every hundredth one for the last hundred and so on. So a reader finds
a handful of folders however long the stream has run, and a batch rewrites little.

A reader takes finished folders only and so sees whole batches. A batch that runs
again after a failure reads what came before it and writes its folder anew, so it
counts once. Folders that a wider one has replaced stay until their owner deletes
them; current readers may still use them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources import files


class BatchTable:
    """The table below ``root``. ``merge`` turns partial rows into fewer ones of the
    same columns; it must not matter how the rows are grouped and ordered."""

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame], width: int = 10):
        self.root, self.merge, self.width = root.rstrip("/"), merge, width

    def _folders(self, spark: SparkSession, first: int, before: int | None) -> list[str]:
        """The widest folders that hold the batches from ``first`` on."""
        found = []
        for last in files.numbers(spark, self.root, "last="):
            if last < first:
                break
            if before is None or last < before:
                start = next(files.finished_numbers(spark, f"{self.root}/last={last}", "first="), None)
                if start is not None:
                    found.append(f"{self.root}/last={last}/first={start}")
                    before = start
        return found

    def partial_rows(self, spark: SparkSession, first: int = 0, before: int | None = None) -> DataFrame | None:
        """The partial rows of the batches from ``first`` on, up to ``before``; None without any."""
        folders = self._folders(spark, first, before)
        return spark.read.parquet(*folders) if folders else None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table after all batches, or as batch ``before`` finds it."""
        rows = self.partial_rows(spark, before=before)
        return None if rows is None else self.merge(rows)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the partial rows of a batch."""
        span = 1
        while (batch_id + 1) % (span * self.width) == 0:
            span *= self.width
        first = batch_id + 1 - span
        earlier = self.partial_rows(rows.sparkSession, first, batch_id) if span > 1 else None
        if earlier is not None:
            rows = self.merge(earlier.unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{self.root}/last={batch_id}/first={first}")
