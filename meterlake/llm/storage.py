"""Intermediate tables of operators that work in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(table: DataFrame, path: str) -> DataFrame:
    """``table``, written to ``path`` in the shared checkpoint folder and read
    again. What was shuffled to compute it is freed at once instead of when the
    driver collects its garbage; later steps need the written files only."""
    conf = table.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return table.sparkSession.read.parquet(path)
