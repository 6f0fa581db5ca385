"""Approximate versions of the counting and scoring jobs, for very large vocabularies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions import scores as S
from keyphrase.functions.words import first_word, second_word
from keyphrase.operators import approx as A
from keyphrase.operators.counts import DEFAULT_FOREGROUND, drop_stop_phrases, foreground_flag
from keyphrase.operators.scoring import top_k
from keyphrase.plans.common import materialise, parsed_rows
from keyphrase.plans.score_jobs import scored_phrases

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six corpus totals in one pass, the vocabulary sizes estimated (within 2%)."""
    rows = drop_stop_phrases(parsed_rows(spark, tables_dir))
    return A.approx_corpus_stats(rows, foreground_flag(DEFAULT_FOREGROUND))


def approx_vocabulary_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, estimated distinct unigrams and bigrams of the stop-filtered rows."""
    return A.approx_vocabulary_by_period(drop_stop_phrases(parsed_rows(spark, tables_dir)))


def approx_heavy_bigrams(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Bigrams holding at least ``phi`` of the 1960 bigram tokens, counted in bounded memory.

    Each partition keeps at most 1/eps counters, so every estimate is within eps*N below the
    true count; listing estimates of at least (phi - eps)*N catches every heavy bigram and
    none under (phi - eps)*N.
    """
    rows = drop_stop_phrases(parsed_rows(spark, tables_dir))
    fg_bigrams = rows.filter(F.col("phrase").contains(" ") & foreground_flag(DEFAULT_FOREGROUND)).select("phrase", "n")
    total = fg_bigrams.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("N")).collect()[0]["N"]
    capacity = int(round(1.0 / eps))
    est = A.heavy_hitters(fg_bigrams, capacity)
    return est.filter(F.col("est") >= F.lit((phi - eps) * total)).select("phrase", F.col("est").alias("est_fg_count"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of the 1960 key-phrase scores from a sketch, without a full sort."""
    return A.score_quantiles(scored_phrases(spark, tables_dir), QUANTILES)


def approx_top_phrases_sketch(spark: SparkSession, tables_dir: str, k: int = 20, counters: int = 20_000) -> DataFrame:
    """The 20 best 1960 key phrases estimated from sketches instead of exact per-phrase counts.

    Every bigram of a Misra-Gries summary of the foreground is scored. Its background count and the
    foreground counts of its words come from count-min sketches; token totals are exact sums and
    vocabulary sizes HyperLogLog estimates. A bigram with smoothed foreground probability p
    scores at most p * (2 ln D + ln B), with D and B the denominators of word and background
    probabilities. While a bigram outside the summary could still beat the k-th best, the summary
    is built again with ten times the ``counters``.
    """
    # the rows are read for every sketch, but their lines are parsed once
    rows = materialise(drop_stop_phrases(parsed_rows(spark, tables_dir)).select("phrase", "period", "n"), "count_rows")
    fg = foreground_flag(DEFAULT_FOREGROUND)
    big = F.col("phrase").contains(" ")
    totals = A.approx_corpus_stats(rows, fg, distinct=A.distinct_estimate).collect()[0].asDict()
    fg_bigrams = rows.filter(big & fg).select("phrase", "n")
    bg_sketch = materialise(A.count_min_sketch(rows.filter(big & ~fg), "phrase", "n"), "background_sketch")
    word_sketch = materialise(A.count_min_sketch(rows.filter(~big & fg), "phrase", "n"), "word_sketch")
    words = totals["total_fg_unigrams"] + totals["unique_fg_unigrams"]
    background = totals["total_bg_bigrams"] + totals["unique_bg_bigrams"]
    foreground = totals["total_fg_bigrams"] + totals["unique_fg_bigrams"]
    highest = 2 * math.log(max(words, 1)) + math.log(max(background, 1))
    while True:
        heavy = materialise(A.heavy_hitters(fg_bigrams, counters), "heavy_bigrams")
        best = materialise(top_k(_score_estimates(heavy, bg_sketch, word_sketch, totals), k), "top_phrases")
        missed = totals["total_fg_bigrams"] / (counters + 1)
        weakest = best.agg(F.min("score"), F.count(F.lit(1))).first()
        complete = weakest[1] == k and weakest[0] >= (missed + 1) / foreground * highest
        if complete or counters > 1.1 * totals["unique_fg_bigrams"]:
            return best
        counters *= 10


def _score_estimates(heavy: DataFrame, bg_sketch: DataFrame, word_sketch: DataFrame, totals: dict[str, int]) -> DataFrame:
    cand = heavy.select("phrase", F.col("est").alias("fg_xy"), first_word("phrase").alias("x"), second_word("phrase").alias("y"))
    cand = A.count_min_estimate(bg_sketch, cand, "phrase", "bg_xy")
    wx = A.count_min_estimate(word_sketch, cand.select(F.col("x").alias("phrase")).distinct(), "phrase", "fg_x").withColumnRenamed("phrase", "x")
    wy = A.count_min_estimate(word_sketch, cand.select(F.col("y").alias("phrase")).distinct(), "phrase", "fg_y").withColumnRenamed("phrase", "y")
    cand = cand.join(wx, "x", "left").join(wy, "y", "left")
    t = S.stat_literals(totals)
    lp_fg = S.log_p_fg(F.col("fg_xy"), t)
    ph = S.phraseness(lp_fg, S.log_p_indep(F.coalesce("fg_x", F.lit(0)), F.coalesce("fg_y", F.lit(0)), t))
    inf = S.informativeness(lp_fg, S.log_p_bg(F.coalesce("bg_xy", F.lit(0)), t))
    return cand.select("phrase", (ph + inf).alias("score"), ph.alias("phraseness"), inf.alias("informativeness"))
