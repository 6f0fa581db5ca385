"""Readers and writers: raw count lines, saved feature and totals lines, TSV files, stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyphrase.schemas import INPUT_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table ``{tables_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
