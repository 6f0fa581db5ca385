"""Jobs over the stage files of earlier runs: saved feature lines and corpus totals.

Rescoring reads the saved features and totals of every run and scores them again without
recounting. Totals are read by statistic name, never by line position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.plans.pipeline import rescore_phrases
from keyphrase.session import new_scratch_dir
from keyphrase.sources import read_table, stages
from keyphrase.sources import feature_lines as FL
from keyphrase.sources.total_lines import parse_total_lines as parse_totals


def validate_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved feature lines as six typed counts, flagging lines that break the format."""
    return FL.validate_feature_lines(read_table(spark, tables_dir, "feature_lines"))


def dedupe_saved_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One saved feature row per run and bigram."""
    return FL.dedupe_saved_features(validate_feature_lines(spark, tables_dir))


def parse_total_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's saved corpus totals, by statistic name, one typed row per run."""
    runs = read_table(spark, tables_dir, "feature_lines").select("run_id")
    return parse_totals(read_table(spark, tables_dir, "total_lines"), run_ids=runs)


def invalid_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature lines that break the saved format, with run, file and line number."""
    return validate_feature_lines(spark, tables_dir).filter(~F.col("is_valid")).select("run_id", "shard", "line_no", "phrase")


def _rescored(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = parse_totals(read_table(spark, tables_dir, "total_lines"))
    return rescore_phrases(validate_feature_lines(spark, tables_dir), totals)


def rescore_saved_features(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every earlier run's saved features scored with that run's saved totals.

    Lines that break the format keep NULL scores and are reported in the table
    ``run_dir/invalid_lines`` with run, file, line number and phrase.
    """
    run_dir = run_dir or new_scratch_dir(spark, "rescore_saved_features")
    stages.save(invalid_feature_lines(spark, tables_dir), f"{run_dir}/invalid_lines")
    return _rescored(spark, tables_dir)


def compare_rescored_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each bigram's score moves between the runs that saved it."""
    scored = _rescored(spark, tables_dir).filter(F.col("score").isNotNull())
    per_phrase = scored.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("runs"), F.min("score").alias("min_score"), F.max("score").alias("max_score")
    )
    return per_phrase.filter(F.col("runs") >= 2)
