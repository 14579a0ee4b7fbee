"""Small file-system steps on any Hadoop file system (HDFS, object stores, local).

Spark writes the data; these helpers only list, move or stamp whole files so
that they appear atomically under the names collectors use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    size: int
    modified_millis: int


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """Every file below ``path``, recursively."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append(FileEntry(st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return out


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as tasks need it."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers N of the folders ``prefix``N directly below ``path``, largest first."""
    fs, jpath = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()] if fs.exists(jpath) else []
    return sorted((int(name[len(prefix) :]) for name in names if name.startswith(prefix)), reverse=True)


def finished_numbers(spark: SparkSession, path: str, prefix: str) -> Iterator[int]:
    """Those of ``numbers`` whose folder Spark finished writing; each is looked
    at only when asked for."""
    return (n for n in numbers(spark, path, prefix) if exists(spark, f"{path}/{prefix}{n}/_SUCCESS"))


def move(spark: SparkSession, src: str, dst: str, modified_millis: int | None = None) -> None:
    """Rename ``src`` to ``dst`` (creating parent folders), optionally stamping
    the file's modification time first so that it lands with that time."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if modified_millis is not None:
        fs.setTimes(jsrc, int(modified_millis), -1)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it is there, so that a job can read or watch it."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself and needs no more."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
