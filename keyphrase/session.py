"""Spark session and scratch-space helpers.

Jobs that must cut lineage or keep stage tables write them below the shared folder that the
cluster names in ``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_scratch_dirs: list[str] = []


def build_session(master: str | None = None, app_name: str = "keyphrase", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: AQE on, UTC time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. A local session
    without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="keyphrase-checkpoints-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the checkpoint root, for one run's stage tables."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _scratch_dirs.append(path)
    return path


def remove_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders that this process made, once their results are no longer needed.

    Tables that jobs returned may read from these folders, so save what should stay first.
    """
    jvm = spark.sparkContext._jvm
    while _scratch_dirs:
        path = jvm.org.apache.hadoop.fs.Path(_scratch_dirs.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def spread_scan(table: DataFrame, parts: int = 4) -> DataFrame:
    """Deal the rows of a table just read evenly to ``parts`` times as many tasks as the scan has splits.

    A file's splits say nothing about its rows: all of a large row group belong to one split, and the
    others are empty. Tokenising in the scan would then leave most cores idle and fill the memory of one
    task. Rows are dealt by number, which needs no sort. Only the layout changes, never the rows. Call it
    on a plain scan, whose partitions are known without a job.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    numbered = table.withColumn("_row", F.monotonically_increasing_id())
    return numbered.repartition(max(cores, parts * table.rdd.getNumPartitions()), "_row").drop("_row")
