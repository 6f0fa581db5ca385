"""Key phrases of single texts: every text's own bigrams, scored for its period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyphrase.functions import scores as S
from keyphrase.functions.words import first_word, has_stop_word, is_bigram, second_word, text_bigrams


def score_used_phrases(counts: DataFrame) -> DataFrame:
    """``period, phrase, score`` of every bigram in each period that uses it, against all others.

    ``counts`` has one row per (phrase, period) with its ``n``, stop words left out; it is read
    several times, so it should be a saved table. Labels stay rows throughout, so their number
    is not limited.
    """
    big = is_bigram("phrase")
    phrases = counts.groupBy("phrase").agg(F.sum("n").alias("everywhere"))
    whole = phrases.agg(
        F.coalesce(F.sum(F.when(big, F.col("everywhere"))), F.lit(0)).alias("tokens"),
        F.count_if(big).alias("bigrams"),
        F.count_if(~big).alias("unigrams"),
    ).first()
    periods = counts.groupBy("period").agg(
        F.coalesce(F.sum(F.when(big, F.col("n"))), F.lit(0)).alias("total_fg_bigrams"),
        F.coalesce(F.sum(F.when(~big, F.col("n"))), F.lit(0)).alias("total_fg_unigrams"),
    )
    words = counts.filter(~big)
    rows = (
        counts.filter(big)
        .select("phrase", "period", F.col("n").alias("fg_xy"), first_word("phrase").alias("x"), second_word("phrase").alias("y"))
        .join(phrases, "phrase")
        .join(words.select("period", F.col("phrase").alias("x"), F.col("n").alias("fg_x")), ["period", "x"], "left")
        .join(words.select("period", F.col("phrase").alias("y"), F.col("n").alias("fg_y")), ["period", "y"], "left")
        .join(periods, "period")
    )
    totals = {
        "total_fg_bigrams": F.col("total_fg_bigrams"),
        "total_bg_bigrams": F.lit(whole.tokens) - F.col("total_fg_bigrams"),
        "total_fg_unigrams": F.col("total_fg_unigrams"),
        "unique_fg_bigrams": F.lit(whole.bigrams),
        "unique_bg_bigrams": F.lit(whole.bigrams),
        "unique_fg_unigrams": F.lit(whole.unigrams),
    }
    zero = F.lit(0)
    log_fg = S.log_p_fg(F.col("fg_xy"), totals)
    log_indep = S.log_p_indep(F.coalesce("fg_x", zero), F.coalesce("fg_y", zero), totals)
    log_bg = S.log_p_bg(F.col("everywhere") - F.col("fg_xy"), totals)
    return rows.select(
        "period", "phrase", (S.phraseness(log_fg, log_indep) + S.informativeness(log_fg, log_bg)).alias("score")
    )


def tag_texts(texts: DataFrame, scores: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``key, rank, phrase, n, score``: the ``k`` best phrases of each text for its ``period``.

    Scores are compared after rounding to 12 decimals, ties by phrase in byte order. Texts
    without a text or a period get no rows.
    """
    usable = texts.filter(F.col("text").isNotNull() & F.col("period").isNotNull())
    found = usable.select(key, "period", F.explode(text_bigrams("text")).alias("phrase")).filter(~has_stop_word("phrase"))
    counted = found.groupBy(key, "period", "phrase").agg(F.count(F.lit(1)).alias("n"))
    best_first = Window.partitionBy(key).orderBy(F.round("score", 12).desc(), "phrase")
    ranked = counted.join(scores, ["period", "phrase"]).withColumn("rank", F.row_number().over(best_first))
    return ranked.filter(F.col("rank") <= k).select(key, "rank", "phrase", "n", "score")
