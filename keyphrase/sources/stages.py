"""Stage tables kept at caller-chosen paths, so later stages can be rerun alone.

A stage table is complete once Spark's committer has written its ``_SUCCESS`` marker: the
writer stages files under ``_temporary`` and moves them into place only when the whole job
succeeded, so a stopped attempt never looks complete. Paths go through Hadoop's FileSystem,
so the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyphrase.schemas import STAGE_SCHEMAS


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed table."""
    hpath, fs = _path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def save(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a stage table as Parquet, replacing any incomplete earlier attempt."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str, stage: str | None = None) -> DataFrame:
    """Read a stage table back, with its declared schema when ``stage`` names one."""
    reader = spark.read
    if stage is not None:
        reader = reader.schema(STAGE_SCHEMAS[stage])
    return reader.parquet(path)


def save_and_load(df: DataFrame, path: str, stage: str | None = None) -> DataFrame:
    """Materialise ``df`` at ``path`` and continue from the saved copy (cuts lineage)."""
    save(df, path)
    return load(df.sparkSession, path, stage)
