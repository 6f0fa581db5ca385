"""Intermediate tables of the operators, kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyphrase.session import new_scratch_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from stored rows: nothing before them is computed again, and a lost
    executor costs no more than the tasks it was running.
    """
    path = new_scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
