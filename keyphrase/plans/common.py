"""Input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyphrase.session import new_scratch_dir
from keyphrase.sources import stages
from keyphrase.sources.count_lines import parse_count_lines, read_count_lines


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of both count tables, tagged with their source table."""
    return read_count_lines(spark, tables_dir)


def parsed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed rows of both count tables."""
    return parse_count_lines(count_lines(spark, tables_dir))


def materialise(df: DataFrame, label: str, stage: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and continue from it."""
    path = new_scratch_dir(df.sparkSession, label)
    return stages.save_and_load(df, path, stage)
