"""The legacy score output: headerless ``phrase TAB score TAB phraseness TAB informativeness``.

Numbers are written with Spark's double-to-text cast (Java style, e.g. ``1.2345E-5``), which
reads back as the same double. A NULL number becomes an empty field, so every line keeps
exactly four fields. Each output file is in phrase byte order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.lines import field, tab_fields

SCORE_FIELDS = ("score", "phraseness", "informativeness")


def _score_line() -> Column:
    numbers = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SCORE_FIELDS]
    return F.concat_ws("\t", F.col("phrase"), *numbers)


def score_lines(scores: DataFrame) -> DataFrame:
    """One ``line`` per score row, in the legacy four-field format."""
    return scores.select("phrase", _score_line().alias("line"))


def sort_by_phrase(scores: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition by phrase and sort each partition in phrase byte order.

    Binary collation compares UTF-8 bytes, so the order is byte order. No global sort is
    needed: each file is ordered on its own, as the legacy reducers wrote them. Without
    ``partitions`` the number of files follows the session's shuffle settings.
    """
    keys = ("phrase",) if partitions is None else (partitions, "phrase")
    return scores.repartition(*keys).sortWithinPartitions("phrase")


def write_phrase_scores(scores: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the scores as text files, each sorted by phrase."""
    sort_by_phrase(score_lines(scores), partitions).select("line").write.mode("overwrite").text(path)


def write_run_scores(scores: DataFrame, path: str) -> None:
    """Write the scores of many runs, one folder ``run_id=<number>`` each, files sorted by phrase.

    Range partitioning cuts a large run into several files and puts small runs into few tasks.
    """
    lines = scores.select("run_id", "phrase", *SCORE_FIELDS)
    ordered = lines.repartitionByRange("run_id", "phrase").sortWithinPartitions("run_id", "phrase")
    ordered.select("run_id", _score_line().alias("line")).write.mode("overwrite").partitionBy("run_id").text(path)


def read_phrase_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score files as typed rows ``phrase, score, phraseness, informativeness``."""
    fields = tab_fields("value")
    return spark.read.option("lineSep", "\n").text(path).select(
        field(fields, 0).alias("phrase"),
        *[field(fields, i).try_cast("double").alias(name) for i, name in enumerate(SCORE_FIELDS, start=1)],
    )
