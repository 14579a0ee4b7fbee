"""Session settings and shared working folders.

Jobs that write intermediate tables (snapshots, staged files, stream sinks)
put them under the folder the cluster names in ``spark.checkpoint.dir``, so
every executor sees them and they survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "meterlake"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as meter data is defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_in_few_tasks(spark: SparkSession) -> None:
    """List the new files of a stream in at most 200 tasks. By default Spark starts up
    to 10,000, which takes longer than listing tens of thousands of small files."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(key, min(200, int(spark.conf.get(key))))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh folder of its own; on a cluster the setting is required,
    because a machine-local folder is not visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if root:
        return root.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an HDFS or object-store path)"
        )
    root = tempfile.mkdtemp(prefix="meterlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{_PACKAGE_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"
