"""N-gram counts from raw text: every word and adjacent word pair, per period label.

Text is lower-cased, cut into segments at every character that is neither a letter nor a
space, and split into maximal letter runs. All of it is built-in array and regex functions,
so tokenising stays in the JVM; the explode feeds a map-side partial count directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyphrase.functions.words import text_ngrams


def ngram_occurrences(docs: DataFrame, text_col: str = "text", period_col: str = "period") -> DataFrame:
    """One ``phrase, period, n=1`` row per word or word-pair occurrence.

    Scoring can aggregate these straight to per-phrase sums, one shuffle instead of two.
    Rows with a NULL text or period add nothing.
    """
    src = docs.select(F.col(text_col).alias("_text"), F.col(period_col).alias("period")).filter(
        F.col("_text").isNotNull() & F.col("period").isNotNull()
    )
    return src.select(F.explode(text_ngrams(F.col("_text"))).alias("phrase"), "period", F.lit(1).cast("bigint").alias("n"))


def count_ngrams(docs: DataFrame, text_col: str = "text", period_col: str = "period") -> DataFrame:
    """``phrase, period, n``: occurrences of each word and word pair per period.

    Rows with a NULL text or period add nothing; repeated texts count each time.
    """
    occurrences = ngram_occurrences(docs, text_col, period_col)
    return occurrences.groupBy("phrase", "period").agg(F.count(F.lit(1)).alias("n"))
