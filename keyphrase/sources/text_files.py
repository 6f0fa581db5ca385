"""Headerless text files on any Hadoop file system (local, HDFS, object stores).

Files are read as plain text and split on tabs, so quotes are ordinary characters and a phrase
that starts with ``"`` cannot swallow the rest of its line as a CSV reader would. Lines end at
line feeds alone; a carriage return is ordinary text. Every path may be a file or a folder,
whose sub-folders are read too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyphrase.sources.count_lines import malformed_count_lines, parse_count_lines


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``shard, block, position, line``: every line with its file and its place in the scan.

    ``block`` is where the scanned piece of the file starts and ``position`` grows along it;
    ``number_lines`` turns both into line numbers for the lines that need one.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    return raw.select(
        F.col("_metadata.file_path").alias("shard"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def number_lines(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace ``block`` and ``position`` of ``some`` lines by the 1-based ``line_no`` in the file.

    ``lines`` is the result of ``read_text_lines`` that ``some`` was filtered from. It is counted
    per scanned piece, which gives one small row each; no line's text is moved.
    """
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("shard", "block")
        .agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .select("shard", "block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    )
    numbered = some.join(blocks, ["shard", "block"]).withColumn(
        "line_no", F.col("position") - F.col("_first") + F.col("_before") + 1
    )
    return numbered.drop("block", "position", "_first", "_before")


def malformed_file_lines(lines: DataFrame) -> DataFrame:
    """``shard, line_no, line, reason`` of the count lines that cannot be parsed."""
    return number_lines(malformed_count_lines(lines), lines).select("shard", "line_no", "line", "reason")


def stop_at_first(malformed: DataFrame) -> None:
    """ValueError that names the first of the malformed lines by file and line number, if there are any."""
    bad = malformed.orderBy("shard", "line_no").first()
    if bad:
        raise ValueError(f"malformed count line: {bad.shard} line {bad.line_no} {bad.reason}")


def read_ngram_counts(spark: SparkSession, paths: str | Sequence[str], on_error: str = "fail") -> DataFrame:
    """Typed ``phrase, period, n`` rows from TSV count files.

    By default a malformed line stops the job before anything is counted, naming the first one
    by file and line number; ``on_error='drop'`` leaves such lines out.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    lines = read_text_lines(spark, paths)
    if on_error == "fail":
        stop_at_first(malformed_file_lines(lines))
    return parse_count_lines(lines).select("phrase", "period", "n")


def union_ngram_counts(unigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Bag union of the two count inputs; duplicate rows stay and add up later."""
    return unigrams.unionByName(bigrams)
