"""Streaming reads of the input tables: new Parquet files are picked up as they land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.schemas import INPUT_TABLES
from keyphrase.sources.count_lines import COUNT_SOURCES


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of one table: ``{tables_dir}/{name}.parquet``, a file or a folder, and later ones named alike.

    A batch takes up to ``files_per_trigger`` new files, so catching up costs few batches.
    """
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{tables_dir}/{name}*.parquet")
    )


def count_line_stream(spark: SparkSession, tables_dir: str, sources: Sequence[str] = COUNT_SOURCES) -> DataFrame:
    """Both count tables as one stream of lines tagged with their source table."""
    streams = [
        table_stream(spark, tables_dir, name).select(F.lit(name).alias("source"), "shard", "line_no", "written_at", "line")
        for name in sources
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
