"""Stop filtering, foreground split, per-phrase counts and corpus totals.

Input rows have at least ``phrase``, ``period`` and ``n``. All counts are 64-bit sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyphrase.functions.words import DEFAULT_STOP_WORDS, has_stop_word, is_bigram

DEFAULT_FOREGROUND = "1960"


def foreground_flag(foreground: str | Sequence[str] = DEFAULT_FOREGROUND, period: str = "period") -> Column:
    """True when the period equals the foreground label (or one of several) exactly."""
    labels = [foreground] if isinstance(foreground, str) else list(foreground)
    return F.coalesce(F.col(period).isin(labels), F.lit(False))


def label_foreground(rows: DataFrame, foreground: str | Sequence[str] = DEFAULT_FOREGROUND) -> DataFrame:
    """Add ``is_foreground``; every other period, odd ones included, is background."""
    return rows.withColumn("is_foreground", foreground_flag(foreground))


def classify_count_rows(
    rows: DataFrame,
    foreground: str | Sequence[str] = DEFAULT_FOREGROUND,
    stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Tag rows with ``is_bigram``, ``is_foreground`` and ``has_stop``."""
    return rows.select(
        "*",
        is_bigram("phrase").alias("is_bigram"),
        foreground_flag(foreground).alias("is_foreground"),
        has_stop_word("phrase", stop_words).alias("has_stop"),
    )


def drop_stop_phrases(rows: DataFrame, stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Drop every row whose phrase has a piece equal to a stop word (the whole row goes)."""
    return rows.filter(~has_stop_word("phrase", stop_words))


def drop_stop_phrases_by_table(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Stop filter against a term table of any size (column ``term``), per distinct phrase.

    Run it on per-phrase counts: the phrases are exploded into pieces, semi-joined with the
    terms and anti-joined back, and the counts are already partitioned by phrase.
    """
    from keyphrase.functions.words import pieces

    stopped = (
        counts.select("phrase", F.explode(pieces("phrase")).alias("term"))
        .join(terms.select("term").filter(F.col("term").isNotNull()).distinct(), "term", "left_semi")
        .select("phrase")
        .distinct()
    )
    return counts.join(stopped, "phrase", "left_anti")


def side_sums(foreground: str | Sequence[str] = DEFAULT_FOREGROUND) -> list[Column]:
    """Aggregates ``bg_count`` and ``fg_count`` of count rows; an absent side is 0."""
    fg = foreground_flag(foreground)
    return [
        F.sum(F.when(side, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(name) for name, side in (("bg_count", ~fg), ("fg_count", fg))
    ]


def phrase_counts(rows: DataFrame, foreground: str | Sequence[str] = DEFAULT_FOREGROUND) -> DataFrame:
    """Foreground and background sums per distinct phrase; an absent side is 0.

    Run the stop filter first. The aggregation combines map-side, so a phrase that holds a
    large share of all rows still sends one partial row per task through the shuffle.
    """
    sums = rows.groupBy("phrase").agg(*side_sums(foreground))
    return sums.select("phrase", is_bigram("phrase").alias("is_bigram"), "bg_count", "fg_count")


def corpus_stats(counts: DataFrame) -> DataFrame:
    """The six totals the scores need, as exactly one row (zeros when nothing survives).

    The vocabulary sizes count every phrase, also when its count on that side is 0, so both
    bigram sizes equal the number of distinct bigrams.
    """
    big = F.col("is_bigram")

    def total(cond: Column, value: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint")

    bigrams = F.count_if(big).cast("bigint")
    return counts.agg(
        total(big, "bg_count").alias("total_bg_bigrams"),
        total(big, "fg_count").alias("total_fg_bigrams"),
        total(~big, "fg_count").alias("total_fg_unigrams"),
        bigrams.alias("unique_bg_bigrams"),
        bigrams.alias("unique_fg_bigrams"),
        F.count_if(~big).cast("bigint").alias("unique_fg_unigrams"),
    )


def compact_counts(rows: DataFrame) -> DataFrame:
    """One row per (phrase, period): summed count and the number of rows that made it."""
    return rows.groupBy("phrase", "period").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("rows")
    )
