"""Mending stored window averages that a stream got wrong.

A stream drops late readings and reads no overwritten file again, so windows it
has stored may lack readings or hold outdated ones. Comparing them with the
averages of the current files tells which to insert, update or delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.schemas import WINDOW_METRICS, WINDOW_SCHEMA

_KEYS = ["meter_id", "window_start", "window_end"]
_MEANS = [name for name, _ in WINDOW_METRICS]

#: Whether the rows named ``old`` and ``new`` are about the same window; NULL is a meter of its own.
_SAME_WINDOW = "old.meter_id <=> new.meter_id and old.window_start = new.window_start and old.window_end = new.window_end"


def window_repairs(stored: DataFrame, current: DataFrame) -> DataFrame:
    """One row per window to mend, with ``action`` ('insert', 'update' or
    'delete') and the current means, which are NULL for 'delete'.

    Both tables hold a window of a meter at most once. Means are compared
    exactly; take both from exact sums so that float noise makes no difference.
    """
    old = stored.select(*_KEYS, F.struct(*_MEANS).alias("old_means")).alias("old")
    new = current.select(*_KEYS, F.struct(*_MEANS).alias("new_means")).alias("new")
    both = old.join(new, F.expr(_SAME_WINDOW), "full_outer")
    action = F.expr("""case when old_means is null then 'insert' when new_means is null then 'delete'
                            when not old_means <=> new_means then 'update' end""")
    keys = [F.expr(f"if(new_means is null, old.{key}, new.{key})").alias(key) for key in _KEYS]
    return both.select(*keys, action.alias("action"), "new_means.*").where("action is not null")


def apply_repairs(stored: DataFrame, repairs: DataFrame) -> DataFrame:
    """The stored windows after the repairs."""
    right = stored.alias("old").join(repairs.alias("new"), F.expr(_SAME_WINDOW), "left_anti")
    mended = repairs.where("action <> 'delete'")
    return right.select(*WINDOW_SCHEMA.names).union(mended.select(*WINDOW_SCHEMA.names))
