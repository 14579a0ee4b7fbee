"""Loading landing folders whose files are overwritten."""

from datetime import datetime

from meterlake.session import new_work_dir
from meterlake.sources import files
from meterlake.sources.landing_table import load_changed_files, read_bad_lines, read_readings

SCHEMA = "file_name string, line_no int, line string, modified_at timestamp"


def version(name, hour, *lines):
    return [(name, n, line, datetime(2026, 3, 2, hour)) for n, line in enumerate(("header", *lines), 1)]


def reading(meter, volts):
    return f"{meter},2026-03-02T00:00:00Z,{volts},1,1,1,50,0.9,5"


def test_overwritten_files_replace_their_rows_in_both_tables(spark):
    root = new_work_dir(spark, "landing")

    def load(rows):
        return load_changed_files(spark.createDataFrame(rows, SCHEMA), root)

    def state():
        good = sorted((r.source_file, r.line_no, r.meter_id, r.voltage) for r in read_readings(spark, root).collect())
        return good, sorted((r.file_name, r.line_no, r.reason) for r in read_bad_lines(spark, root).collect())

    assert state() == ([], [])
    first = version("/a/x.csv", 1, reading("A", 230), "short") + version("/b/c/x.csv", 1, reading("B", 231)) + version("/b/_y.csv", 1, reading("C", 1))
    assert load([]) == 0 and load(first) == 2
    assert state() == ([("/a/x.csv", 2, "A", 230.0), ("/b/c/x.csv", 2, "B", 231.0)], [("/a/x.csv", 3, "field_count")])

    # One file now is only a header, another comes in two versions at once.
    second = first + version("/b/c/x.csv", 2) + version("/a/x.csv", 2, reading("A", 1)) + version("/a/x.csv", 3, reading("", 2), reading("A", 233))
    assert load(second) == 2
    after = ([("/a/x.csv", 3, "A", 233.0)], [("/a/x.csv", 2, "no_meter")])
    assert state() == after

    folders = files.numbers(spark, root, "version=")
    assert load(second) == 0 and load(first) == 0
    assert state() == after and files.numbers(spark, root, "version=") == folders
