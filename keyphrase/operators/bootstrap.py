"""Confidence intervals of the phrase scores by a Poisson bootstrap over count files.

For every replicate each file gets an independent Poisson(1) weight, drawn from a hash of the
file's identity, the replicate number and a seed: the resample is the same after a task retry.
The weights are drawn once a file, not once a phrase and file. Counts are summed per phrase and
file first, so a phrase that fills much of the input sends one row per file on to the weighted
sums. A phrase whose files all draw 0 counts as unused in that
replicate; the vocabulary sizes stay those of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyphrase.functions import scores as S
from keyphrase.functions.words import DEFAULT_STOP_WORDS, first_word, is_bigram, second_word
from keyphrase.operators.counts import DEFAULT_FOREGROUND, drop_stop_phrases, foreground_flag
from keyphrase.plans.common import materialise

# P(K <= k) for K ~ Poisson(1), k = 0..11: e^-1 * sum_{j<=k} 1/j!
POISSON_1_CDF = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(12)]
MASK = (1 << 53) - 1


def poisson_weights(identity: Sequence[str], replicates: int, seed: int) -> Column:
    """An array with one Poisson(1) draw per replicate, fixed by the ``identity`` columns."""
    numbers = F.sequence(F.lit(1), F.lit(replicates))
    uniform = F.transform(numbers, lambda b: F.xxhash64(*identity, b, F.lit(seed)).bitwiseAND(F.lit(MASK)) / float(MASK + 1))
    return F.transform(uniform, lambda u: F.size(F.filter(F.lit(POISSON_1_CDF), lambda p: p <= u)))


def file_weights(counts: DataFrame, identity: Sequence[str], replicates: int, seed: int) -> DataFrame:
    """``file, w``: each file's weights in all replicates, after a 1 for the plain counts."""
    files = counts.select(F.struct(*identity).alias("file")).distinct()
    draws = poisson_weights([f"file.{c}" for c in identity], replicates, seed)
    return files.select("file", F.concat(F.array(F.lit(1)), draws).alias("w"))


def bootstrap_scores(
    rows: DataFrame,
    identity: Sequence[str] = ("source", "shard"),
    replicates: int = 100,
    seed: int = 17,
    level: float = 0.95,
    foreground: str = DEFAULT_FOREGROUND,
) -> DataFrame:
    """``phrase, score, ci_low, ci_high, replicates``: bootstrap interval of each bigram's score.

    ``rows`` are parsed count rows; ``identity`` names the columns that identify a file.
    ``replicates`` counts those that gave the phrase a score.
    """
    fg = foreground_flag(foreground)
    by_file = drop_stop_phrases(rows, DEFAULT_STOP_WORDS).groupBy("phrase", *identity).agg(
        F.sum(F.when(fg, F.col("n")).otherwise(0)).alias("fg"), F.sum(F.when(~fg, F.col("n")).otherwise(0)).alias("bg")
    )
    by_file = materialise(by_file, "file_counts")
    weights = materialise(file_weights(by_file, identity, replicates, seed), "file_weights")
    drawn = by_file.join(weights, F.struct(*identity).eqNullSafe(F.col("file")))
    # place 0 holds the plain counts, the others one replicate each
    places = range(replicates + 1)
    sums = {side: F.array(*[F.sum(F.col(side).cast("double") * F.col("w")[b]) for b in places]) for side in ("fg", "bg")}
    counts = drawn.groupBy("phrase").agg(*[s.alias(side) for side, s in sums.items()])
    counts = counts.withColumn("is_bigram", is_bigram("phrase")).checkpoint(eager=True)

    big = F.col("is_bigram")

    def total(side: str, kind: Column) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(kind, F.col(side)[b])), F.lit(0.0)) for b in places])

    totals = counts.agg(
        total("fg", big).alias("total_fg_bigrams"), total("bg", big).alias("total_bg_bigrams"),
        total("fg", ~big).alias("total_fg_unigrams"), F.count_if(big).alias("bigrams"), F.count_if(~big).alias("unigrams"),
    ).first()
    sizes = {
        "unique_fg_bigrams": F.lit(totals["bigrams"]), "unique_bg_bigrams": F.lit(totals["bigrams"]),
        "unique_fg_unigrams": F.lit(totals["unigrams"]),
    }
    summed = {name: F.lit(totals[name]) for name in ("total_fg_bigrams", "total_bg_bigrams", "total_fg_unigrams")}

    unigrams = counts.where(~big)
    bigrams = counts.where(big).select("phrase", first_word("phrase").alias("x"), second_word("phrase").alias("y"), "fg", "bg")
    joined = bigrams.join(unigrams.select(F.col("phrase").alias("x"), F.col("fg").alias("fg_x")), "x", "left")
    joined = joined.join(unigrams.select(F.col("phrase").alias("y"), F.col("fg").alias("fg_y")), "y", "left")

    def score(b: Column) -> Column:
        t = sizes | {name: values[b] for name, values in summed.items()}
        lp_fg = S.log_p_fg(F.col("fg")[b], t)
        words = [F.coalesce(F.col(name)[b], F.lit(0.0)) for name in ("fg_x", "fg_y")]
        return S.phraseness(lp_fg, S.log_p_indep(*words, t)) + S.informativeness(lp_fg, S.log_p_bg(F.col("bg")[b], t))

    scored = joined.select("phrase", F.transform(F.sequence(F.lit(0), F.lit(replicates)), score).alias("all"))
    drawn_scores = F.array_sort(F.filter(F.slice("all", 2, replicates), lambda s: s.isNotNull()))
    ranked = scored.select("phrase", F.col("all")[0].alias("score"), drawn_scores.alias("drawn"))
    n, tail = F.size("drawn"), (1.0 - level) / 2.0

    def bound(share: float) -> Column:
        return F.get("drawn", F.greatest(F.lit(1), F.ceil(n * share).cast("int")) - 1)

    return ranked.select("phrase", "score", bound(tail).alias("ci_low"), bound(1.0 - tail).alias("ci_high"), n.alias("replicates"))
