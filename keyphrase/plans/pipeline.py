"""The scoring pipeline: counts -> totals -> features -> scores, with restartable stages.

``phrase_counts`` feeds four branches (bigrams, the x and y lookups, the totals). It is written
once as a stage table and read back, so the raw input is scanned a single time and every
later stage can be rerun alone. The totals are one row; they travel to the driver as six
numbers and come back as literals, so scoring is a narrow projection over the features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions import scores as S
from keyphrase.functions.words import DEFAULT_STOP_WORDS, has_stop_word, is_bigram
from keyphrase.operators.counts import (
    DEFAULT_FOREGROUND, corpus_stats, drop_stop_phrases, drop_stop_phrases_by_table, phrase_counts, side_sums,
)
from keyphrase.operators.features import bigram_features
from keyphrase.operators.scoring import corpus_stats_values, score_features
from keyphrase.schemas import CORPUS_STATS_COLUMNS
from keyphrase.sources import stages
from keyphrase.sources.count_lines import tag_count_lines
from keyphrase.sources.feature_lines import dedupe_saved_features

STAGES = ("phrase_counts", "corpus_stats", "bigram_features", "phrase_scores")


@dataclass(frozen=True)
class StageLayout:
    """Where one run keeps its stage tables."""

    root: str

    def path(self, stage: str) -> str:
        return f"{self.root.rstrip('/')}/{stage}"


@dataclass
class PipelineResult:
    scores: DataFrame
    phrase_counts: DataFrame
    corpus_stats: DataFrame
    bigram_features: DataFrame
    reused: dict[str, bool]


def count_phrases(
    rows: DataFrame,
    foreground: str | Sequence[str] = DEFAULT_FOREGROUND,
    stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS,
    stop_terms: DataFrame | None = None,
) -> DataFrame:
    """Stop filter then per-phrase sums. ``stop_terms`` (a ``term`` table) replaces the list."""
    if stop_terms is not None:
        return drop_stop_phrases_by_table(phrase_counts(rows, foreground), stop_terms)
    return phrase_counts(drop_stop_phrases(rows, stop_words), foreground)


def sift_count_lines(
    lines: DataFrame,
    path: str,
    foreground: str | Sequence[str] = DEFAULT_FOREGROUND,
    stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Phrase counts and malformed lines of raw count lines, from a single scan.

    One aggregation sums the valid lines by phrase and groups each malformed line by itself. Its
    result is kept at ``path`` and holds no more than the vocabulary and the malformed lines.
    The malformed lines come back with a reason, exact copies included.
    """
    tagged = tag_count_lines(lines)
    bad = F.col("reason").isNotNull()
    rows = tagged.filter(bad | ~has_stop_word("phrase", stop_words))
    sifted = rows.groupBy(
        F.when(~bad, F.col("phrase")).alias("phrase"), F.when(bad, F.struct(*lines.columns, "reason")).alias("malformed")
    ).agg(*side_sums(foreground), F.count(F.lit(1)).alias("copies"))
    sifted = stages.save_and_load(sifted, path)
    counts = sifted.filter("malformed is null").select("phrase", is_bigram("phrase").alias("is_bigram"), "bg_count", "fg_count")
    copies = F.explode(F.expr("array_repeat(malformed, int(copies))")).alias("malformed")
    return counts, sifted.filter("malformed is not null").select(copies).select("malformed.*")


def run_pipeline(
    spark: SparkSession,
    rows: DataFrame,
    layout: StageLayout,
    foreground: str | Sequence[str] = DEFAULT_FOREGROUND,
    stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS,
    stop_terms: DataFrame | None = None,
    resume: bool = False,
) -> PipelineResult:
    """Score every bigram of ``rows`` (``phrase, period, n``), keeping the stage tables.

    With ``resume=True`` each complete stage table is reused and only missing or incomplete
    ones are rebuilt; when ``phrase_counts`` is complete the input is never read. Without it,
    every stage is rebuilt and overwritten.
    """
    return run_stages(spark, lambda: count_phrases(rows, foreground, stop_words, stop_terms), layout, resume)


def run_stages(spark: SparkSession, count: Callable[[], DataFrame], layout: StageLayout, resume: bool = False) -> PipelineResult:
    """The stages of ``run_pipeline`` over the phrase counts that ``count`` gives; it is called only if they are needed."""
    reused: dict[str, bool] = {}

    def stage(name: str, build) -> DataFrame:
        path = layout.path(name)
        if resume and stages.is_complete(spark, path):
            reused[name] = True
            return stages.load(spark, path, name)
        reused[name] = False
        return stages.save_and_load(build(), path, name)

    counts = stage("phrase_counts", count)
    stats = stage("corpus_stats", lambda: corpus_stats(counts).coalesce(1))
    features = stage("bigram_features", lambda: bigram_features(counts))
    totals = corpus_stats_values(stats)
    scores = stage("phrase_scores", lambda: score_features(features, totals))
    return PipelineResult(scores, counts, stats, features, reused)


def find_phrases(
    rows: DataFrame,
    stage_dir: str,
    foreground: str | Sequence[str] = DEFAULT_FOREGROUND,
    stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS,
    stop_terms: DataFrame | None = None,
) -> DataFrame:
    """The whole pipeline from parsed count rows to ``phrase, score, phraseness, informativeness``."""
    spark = rows.sparkSession
    return run_pipeline(spark, rows, StageLayout(stage_dir), foreground, stop_words, stop_terms).scores


def rescore_stage_tables(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Score the saved ``bigram_features`` and ``corpus_stats`` of a run without recounting.

    A bigram saved more than once keeps one deterministic row.
    """
    from keyphrase.operators.scoring import dedupe_scores

    layout = StageLayout(stage_dir)
    for name in ("bigram_features", "corpus_stats"):
        if not stages.is_complete(spark, layout.path(name)):
            raise FileNotFoundError(f"stage table {name} is missing or incomplete under {stage_dir}")
    features = stages.load(spark, layout.path("bigram_features"), "bigram_features")
    totals = corpus_stats_values(stages.load(spark, layout.path("corpus_stats"), "corpus_stats"))
    return dedupe_scores(score_features(features, totals))


def score_in_memory(
    rows: DataFrame,
    foreground: str | Sequence[str] = DEFAULT_FOREGROUND,
    stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Score without stage tables (small inputs and tests): the counts are cached instead."""
    counts = count_phrases(rows, foreground, stop_words).cache()
    totals = corpus_stats_values(corpus_stats(counts))
    return score_features(bigram_features(counts), totals)


def rescore_phrases(features: DataFrame, totals: DataFrame) -> DataFrame:
    """Score saved features with saved per-run totals, one row per (run, phrase)."""
    return score_saved_features(dedupe_saved_features(features), totals)


def score_saved_features(features: DataFrame, totals: DataFrame) -> DataFrame:
    """Score one saved feature row per (run, phrase) with its run's totals, without recounting.

    ``features`` has ``run_id, phrase`` and the six counts (``bx .. cy``) plus ``is_valid``;
    ``totals`` one row per run. Invalid rows and runs without totals keep NULL scores. The
    totals join is an equi-join on ``run_id``; adaptive execution broadcasts the per-run table
    when its measured size is small.
    """
    joined = features.join(totals.select("run_id", *CORPUS_STATS_COLUMNS), "run_id", "left")
    t = S.stat_columns()
    valid = F.col("is_valid")
    lp_fg = F.when(valid, S.log_p_fg(F.col("cxy"), t))
    lp_indep = F.when(valid, S.log_p_indep(F.col("cx"), F.col("cy"), t))
    lp_bg = F.when(valid, S.log_p_bg(F.col("bxy"), t))
    scored = joined.select(
        "run_id", "phrase",
        S.phraseness(lp_fg, lp_indep).alias("phraseness"),
        S.informativeness(lp_fg, lp_bg).alias("informativeness"),
    )
    return scored.select(
        "run_id", "phrase", (F.col("phraseness") + F.col("informativeness")).alias("score"), "phraseness", "informativeness"
    )
