"""Whole runs from text files to text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.words import DEFAULT_STOP_WORDS
from keyphrase.plans.common import materialise
from keyphrase.plans.pipeline import StageLayout, run_stages, score_saved_features, sift_count_lines
from keyphrase.session import new_scratch_dir
from keyphrase.sources import stages
from keyphrase.sources.feature_lines import first_valid_features, tag_feature_lines
from keyphrase.sources.sinks import read_phrase_scores, write_phrase_scores, write_run_scores
from keyphrase.sources.text_files import number_lines, read_text_lines, stop_at_first
from keyphrase.sources.total_lines import parse_total_lines

# Files of a saved run lie below a folder of this name.
RUN_FOLDER = r"/run_id=([0-9]+)/"


def score_count_files(
    spark: SparkSession,
    unigrams: str,
    bigrams: str,
    out: str,
    foreground: str = "1960",
    run_dir: str | None = None,
    stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Score count files and write the scores to the folder ``out``; return them as read back.

    Each input path is a file or a folder. Malformed lines are set aside in ``run_dir/quarantine``
    with their file, line number and reason, beside the stage tables; a ``strict`` run stops at
    them instead, naming the first, and writes no scores. ``resume`` continues a stopped run of the
    same ``run_dir`` and settings from its complete stage tables.
    """
    if resume and not run_dir:
        raise ValueError("a run can only be resumed from its run_dir")
    run_dir = run_dir or new_scratch_dir(spark, "score_count_files")

    def counted() -> DataFrame:
        lines = read_text_lines(spark, [unigrams, bigrams])
        counts, malformed = sift_count_lines(lines, f"{run_dir}/sifted", foreground, stop_words)
        numbered = number_lines(malformed, lines).select("shard", "line_no", "line", "reason")
        bad = stages.save_and_load(numbered, f"{run_dir}/quarantine")
        if strict:
            stop_at_first(bad)
        return counts

    write_phrase_scores(run_stages(spark, counted, StageLayout(run_dir), resume).scores, out)
    return read_phrase_scores(spark, out)


def _run_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_text_lines(spark, path).withColumn("run_id", F.regexp_extract("shard", RUN_FOLDER, 1).cast("bigint"))


def rescore_run_files(
    spark: SparkSession, features: str, totals: str, out: str, invalid: str | None = None
) -> DataFrame:
    """Score the feature and totals files of earlier runs again, without recounting.

    Both folders hold one folder ``run_id=<number>`` per run. The scores of each run are written
    below ``out`` in the same way; feature lines that break the format go to the table
    ``invalid`` (by default in the shared scratch folder) with run, file and line number.
    """
    lines = _run_lines(spark, features)
    tagged = tag_feature_lines(lines)
    bad = tagged.filter(~F.col("is_valid")).select("run_id", "shard", "block", "position", "line")
    stages.save(number_lines(bad, lines), invalid or new_scratch_dir(spark, "invalid_feature_lines"))
    scored = score_saved_features(first_valid_features(tagged), parse_total_lines(_run_lines(spark, totals)))
    scored = materialise(scored, "rescored_runs")
    write_run_scores(scored, out)
    return scored
