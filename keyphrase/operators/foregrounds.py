"""Score every bigram against several foregrounds in one pass.

Instead of rerunning the pipeline per foreground, each phrase carries an array of its counts
in every foreground label (one aggregation, combined map-side) and its total. The word
lookups join once on these arrays, and only the final projection explodes one row per
(foreground, bigram). The per-foreground totals are a handful of numbers per label and
travel as literal arrays. Background = total - foreground, so every period that is not the
foreground (odd labels included) is background.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyphrase.functions import scores as S
from keyphrase.functions.words import DEFAULT_STOP_WORDS, first_word, is_bigram, second_word
from keyphrase.operators.counts import drop_stop_phrases
from keyphrase.operators.scoring import top_k_per_group
from keyphrase.plans.common import materialise
from keyphrase.schemas import CORPUS_STATS_COLUMNS

BLOCK = 100  # labels whose counts share one row; more labels are scored block by block


def decade_labels(first: int = 1800, last: int = 2000, step: int = 10) -> list[str]:
    """Decade labels '1800', '1810', ... '2000'."""
    return [str(year) for year in range(first, last + 1, step)]


def label_blocks(labels: Sequence[str], size: int = BLOCK) -> list[list[str]]:
    """``labels`` in blocks of at most ``size``."""
    return [list(labels[i : i + size]) for i in range(0, len(labels), size)]


def foreground_counts(rows: DataFrame, foregrounds: Sequence[str]) -> DataFrame:
    """Per phrase: ``total`` and ``fg`` = array of its count in each foreground label."""
    per_label = [F.sum(F.when(F.col("period") == f, F.col("n")).otherwise(F.lit(0))).cast("bigint") for f in foregrounds]
    return rows.groupBy("phrase").agg(F.sum("n").cast("bigint").alias("total"), F.array(*per_label).alias("fg")).withColumn(
        "is_bigram", is_bigram("phrase")
    )


def foreground_stats(counts: DataFrame, k: int) -> dict[str, list[int]]:
    """The six totals for each of the k foregrounds (one small row fetched to the driver)."""
    big = F.col("is_bigram")
    aggs = [F.coalesce(F.sum(F.when(big, F.col("total"))), F.lit(0)).cast("bigint").alias("all_bigrams"),
            F.count_if(big).cast("bigint").alias("bigrams"), F.count_if(~big).cast("bigint").alias("unigrams")]
    for i in range(k):
        aggs.append(F.coalesce(F.sum(F.when(big, F.col("fg")[i])), F.lit(0)).cast("bigint").alias(f"fgb{i}"))
        aggs.append(F.coalesce(F.sum(F.when(~big, F.col("fg")[i])), F.lit(0)).cast("bigint").alias(f"fgu{i}"))
    row = counts.agg(*aggs).collect()[0]
    return {
        "total_bg_bigrams": [row["all_bigrams"] - row[f"fgb{i}"] for i in range(k)],
        "total_fg_bigrams": [row[f"fgb{i}"] for i in range(k)],
        "total_fg_unigrams": [row[f"fgu{i}"] for i in range(k)],
        "unique_bg_bigrams": [row["bigrams"]] * k,
        "unique_fg_bigrams": [row["bigrams"]] * k,
        "unique_fg_unigrams": [row["unigrams"]] * k,
    }


def with_word_counts(counts: DataFrame, k: int) -> DataFrame:
    """``phrase, total, fg, fg_x, fg_y``: each bigram with the arrays of its own and its words' counts."""
    zeros = F.array_repeat(F.lit(0).cast("bigint"), k)
    unigrams = counts.filter(~F.col("is_bigram"))
    ux = unigrams.select(F.col("phrase").alias("x"), F.col("fg").alias("fg_x_all"))
    uy = unigrams.select(F.col("phrase").alias("y"), F.col("fg").alias("fg_y_all"))
    bigrams = counts.filter(F.col("is_bigram")).select(
        "phrase", first_word("phrase").alias("x"), second_word("phrase").alias("y"), "total", "fg"
    )
    joined = bigrams.join(ux, "x", "left").join(uy, "y", "left")
    return joined.select("phrase", "total", "fg", F.coalesce("fg_x_all", zeros).alias("fg_x"), F.coalesce("fg_y_all", zeros).alias("fg_y"))


def _parts_of_score(total: Column, fg_xy: Column, fg_x: Column, fg_y: Column, t: Mapping[str, Column]) -> tuple[Column, Column]:
    """Phraseness and informativeness for one foreground."""
    lp_fg = S.log_p_fg(fg_xy, t)
    return S.phraseness(lp_fg, S.log_p_indep(fg_x, fg_y, t)), S.informativeness(lp_fg, S.log_p_bg(total - fg_xy, t))


def score_bigrams(bigrams: DataFrame, foregrounds: Sequence[str], stats: Mapping[str, list[int]]) -> DataFrame:
    """``foreground, phrase, score, phraseness, informativeness`` of bigrams ``with_word_counts``."""
    zipped = bigrams.select("phrase", "total", F.posexplode(F.arrays_zip(F.col("fg").alias("fg_xy"), "fg_x", "fg_y")).alias("i", "c"))
    idx = F.col("i") + 1
    t = {name: F.element_at(F.array(*[F.lit(v).cast("bigint") for v in stats[name]]), idx) for name in CORPUS_STATS_COLUMNS}
    phraseness, informativeness = _parts_of_score(F.col("total"), F.col("c.fg_xy"), F.col("c.fg_x"), F.col("c.fg_y"), t)
    labels = F.array(*[F.lit(f) for f in foregrounds])
    scored = zipped.select(
        F.element_at(labels, idx).alias("foreground"), "phrase", phraseness.alias("phraseness"), informativeness.alias("informativeness")
    )
    return scored.select(
        "foreground", "phrase", (F.col("phraseness") + F.col("informativeness")).alias("score"), "phraseness", "informativeness"
    )


def score_foregrounds_from_counts(counts: DataFrame, foregrounds: Sequence[str]) -> DataFrame:
    """``foreground, phrase, score, phraseness, informativeness`` from ``foreground_counts``."""
    k = len(foregrounds)
    return score_bigrams(with_word_counts(counts, k), foregrounds, foreground_stats(counts, k))


def top_foreground_phrases(rows: DataFrame, foregrounds: Sequence[str], k: int, stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS) -> DataFrame:
    """The ``k`` best bigrams of each foreground, ranked from 1; the same rows as ranking all of ``score_foregrounds``.

    Ranking sorts every score of every foreground. So a border is found first: bigrams are dealt into
    groups, and the k-th highest of the groups' best scores can't be above the k-th highest score of
    all. Only bigrams that reach the border of a foreground are ranked.
    """
    counts = materialise(foreground_counts(drop_stop_phrases(rows, stop_words), foregrounds), "foreground_counts")
    stats = foreground_stats(counts, len(foregrounds))
    bigrams = materialise(with_word_counts(counts, len(foregrounds)), "foreground_bigrams")
    scores = []
    for i in range(len(foregrounds)):
        t = S.stat_literals({name: stats[name][i] for name in CORPUS_STATS_COLUMNS})
        phraseness, informativeness = _parts_of_score(F.col("total"), F.col("fg")[i], F.col("fg_x")[i], F.col("fg_y")[i], t)
        scores.append(phraseness + informativeness)
    group = F.pmod(F.hash("phrase"), F.lit(50 * k))
    best = bigrams.groupBy(group.alias("group")).agg(*[F.max(s).alias(f"best{i}") for i, s in enumerate(scores)]).collect()
    reaches = F.lit(False)
    for i, score in enumerate(scores):
        highest = sorted((row[f"best{i}"] for row in best if row[f"best{i}"] is not None), reverse=True)
        reaches = reaches | (score >= highest[k - 1] if len(highest) >= k else score.isNotNull())
    return top_k_per_group(score_bigrams(bigrams.filter(reaches), foregrounds, stats), "foreground", k)


def score_foregrounds(
    rows: DataFrame,
    foregrounds: Sequence[str],
    stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS,
    stage_path: str | None = None,
) -> DataFrame:
    """Score every stop-filtered bigram with each label in turn as the foreground.

    ``stage_path`` keeps the per-phrase count arrays as a table, so the raw input is read
    once although the counts feed the totals and three join inputs.
    """
    counts = foreground_counts(drop_stop_phrases(rows, stop_words), foregrounds)
    if stage_path is not None:
        from keyphrase.sources import stages

        counts = stages.save_and_load(counts, stage_path)
    return score_foregrounds_from_counts(counts, foregrounds)
