"""Tables that are rewritten as a whole.

Every rewrite is a new folder ``version=N`` below the table's root, and readers
take the newest finished one. So they see the old rows until the new ones are
complete, and a rewrite that fails changes nothing. Older versions stay until
their owner deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources import files

_PREFIX = "version="


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest finished version, or None."""
    newest = next(files.finished_numbers(spark, root, _PREFIX), None)
    return None if newest is None else f"{root}/{_PREFIX}{newest}"


def write_version(table: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``table`` as the next version and return its folder.

    With ``partition_by``, rows of equal values lie together, in as few files as
    their size needs; Spark splits large groups over several tasks.
    """
    spark = table.sparkSession
    number = max(files.numbers(spark, root, _PREFIX), default=0) + 1
    folder = f"{root}/{_PREFIX}{number}"
    if partition_by:
        table = table.hint("rebalance", *partition_by)
    table.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    return folder
