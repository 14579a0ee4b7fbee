"""Submit-time entry of the streaming window job.

    spark-submit --py-files meterlake.zip meterlake/streaming/cli.py INPUT OUTPUT \
        --checkpoint CKPT [--trigger-interval "30 seconds"] [--available-now] [--source csv|table]

Runs until stopped (or, with ``--available-now``, until the files present at
start are processed).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from meterlake.sources.tables import DEFAULT_DATABASE, WINDOW_TABLE, ensure_database, register_windows
from meterlake.streaming.window_job import DEFAULT_TRIGGER, start_window_job


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Stream meter readings into five-minute window averages")
    parser.add_argument("input_path", help="watched folder that receives reading files")
    parser.add_argument("output_path", help="folder the window averages are appended to (Parquet)")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this job (one per job)")
    parser.add_argument("--trigger-interval", default=DEFAULT_TRIGGER, help="micro-batch interval")
    parser.add_argument("--available-now", action="store_true", help="process the present files, then stop")
    parser.add_argument("--source", choices=["csv", "table"], default="csv", help="CSV files or typed Parquet")
    parser.add_argument("--names", choices=["canonical", "short"], default="canonical")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--recursive", action="store_true", help="also read files in sub-folders")
    parser.add_argument("--legacy-layout", action="store_true", help="write the seven-column layout")
    parser.add_argument("--window", default="5 minutes")
    parser.add_argument("--lateness", default="5 minutes")
    parser.add_argument("--state-partitions", type=int, default=None)
    parser.add_argument("--table", default=None, help="register the output folder as DATABASE.TABLE")
    return parser.parse_args(argv)


def session_builder(table: str | None):
    """The job's session; a table that is to outlive the job needs Hive's catalog."""
    builder = SparkSession.builder.appName("meterlake-window-averages")
    return builder.enableHiveSupport() if table else builder


def main(argv=None, spark: SparkSession | None = None, wait: bool = True):
    args = parse_args(argv)
    spark = spark or session_builder(args.table).getOrCreate()
    if args.table:
        database, _, table = args.table.rpartition(".")
        database = database or DEFAULT_DATABASE
        ensure_database(spark, database)
        spark.catalog.setCurrentDatabase(database)
        register_windows(spark, args.output_path, table or WINDOW_TABLE, database)
    query = start_window_job(
        spark,
        args.input_path,
        args.output_path,
        args.checkpoint,
        trigger=args.trigger_interval,
        available_now=args.available_now,
        source=args.source,
        names=args.names,
        max_files_per_trigger=args.max_files_per_trigger,
        recursive=args.recursive,
        legacy_layout=args.legacy_layout,
        duration=args.window,
        lateness=args.lateness,
        state_partitions=args.state_partitions,
    )
    if wait:
        query.awaitTermination()
    return query


if __name__ == "__main__":
    main()
