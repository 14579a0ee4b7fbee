"""Text files under names that the rows give."""

import os
from datetime import datetime

import pytest

from meterlake.schemas import READINGS_TABLE_SCHEMA
from meterlake.session import list_in_few_tasks
from meterlake.sources import files
from meterlake.sources.export import export_batches_by_label, export_readings_csv


def reading(second, n):
    return ("M", f"2024-01-01T00:00:{second:02d}Z", *[1.0] * 7, "s", n, datetime(2024, 1, 1))


def test_exports_move_no_file_on_the_driver(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("one call per file")

    monkeypatch.setattr(files, "move", refuse)
    readings = spark.createDataFrame([reading(n % 20, n) for n in range(100)], READINGS_TABLE_SCHEMA)
    got = export_batches_by_label(readings, f"{tmp_path}/uploads", f"{tmp_path}/staging").collect()
    assert sorted((r.file_name, r.rows) for r in got) == [(f"readings_20240101T0000{s:02d}Z.csv", 5) for s in range(20)]


def test_an_export_is_a_new_folder_with_its_files_only(spark, tmp_path):
    readings = spark.createDataFrame([reading(1, n) for n in range(25)], READINGS_TABLE_SCHEMA).coalesce(1)
    export_readings_csv(readings, f"{tmp_path}/csv", rows_per_file=10)
    assert sorted(len(p.read_text().splitlines()) for p in (tmp_path / "csv").iterdir()) == [6, 11, 11]
    with pytest.raises(FileExistsError):
        export_readings_csv(readings, f"{tmp_path}/csv")


def test_new_files_are_listed_in_few_tasks(spark):
    session = spark.newSession()
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    list_in_few_tasks(session)
    assert int(session.conf.get(key)) == 200
    session.conf.set(key, 8)
    list_in_few_tasks(session)
    assert int(session.conf.get(key)) == 8
