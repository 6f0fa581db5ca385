"""Word lookups: the words of each bigram joined to their unigram counts.

``x`` is the text before a bigram's first space, ``y`` the text after it up to the next space.
The unigram table grows with the vocabulary, so no broadcast is forced. Both tables are shuffled by
word and each task hashes its part of the unigrams. The bigrams, many more and crowded at hot words,
pass by without being sorted, so a task's memory doesn't grow with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyphrase.functions.words import first_word, second_word


def split_bigrams(df: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``."""
    return df.withColumn("x", first_word("phrase")).withColumn("y", second_word("phrase"))


def bigram_rows(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("is_bigram"))


def unigram_rows(counts: DataFrame) -> DataFrame:
    return counts.filter(~F.col("is_bigram"))


def word_bigram_index(counts: DataFrame) -> DataFrame:
    """The distinct (word, bigram) pairs; a bigram ``x x`` gives one row.

    Phrases are already distinct in ``counts``, so this is a narrow explode with no shuffle.
    """
    bigrams = split_bigrams(bigram_rows(counts))
    return bigrams.select(F.explode(F.array_distinct(F.array("x", "y"))).alias("word"), "phrase")


def _unigram_lookup(counts: DataFrame, word: str, bg: str, fg: str) -> DataFrame:
    return unigram_rows(counts).select(
        F.col("phrase").alias(word), F.col("bg_count").alias(bg), F.col("fg_count").alias(fg)
    ).hint("shuffle_hash")


def word_counts(counts: DataFrame) -> DataFrame:
    """Two rows per bigram (pos 0 for x, 1 for y) with the word's unigram counts, 0 if none."""
    words = split_bigrams(bigram_rows(counts)).select(
        "phrase", F.posexplode(F.array("x", "y")).alias("pos", "word")
    )
    looked_up = words.join(_unigram_lookup(counts, "word", "ubg", "ufg"), "word", "left")
    return looked_up.select(
        "phrase",
        F.col("pos").cast("int").alias("pos"),
        "word",
        F.coalesce("ubg", F.lit(0)).cast("bigint").alias("bg_count"),
        F.coalesce("ufg", F.lit(0)).cast("bigint").alias("fg_count"),
    )


def bigram_features(counts: DataFrame) -> DataFrame:
    """Per bigram: its own counts and the unigram counts of x and y (0 when missing)."""
    bigrams = split_bigrams(bigram_rows(counts)).select(
        "phrase", "x", "y", F.col("bg_count").alias("bg_xy"), F.col("fg_count").alias("fg_xy")
    )
    joined = bigrams.join(_unigram_lookup(counts, "x", "_bg_x", "_fg_x"), "x", "left").join(
        _unigram_lookup(counts, "y", "_bg_y", "_fg_y"), "y", "left"
    )
    zero = F.lit(0)
    return joined.select(
        "phrase",
        F.coalesce("_bg_x", zero).cast("bigint").alias("bg_x"),
        F.coalesce("_fg_x", zero).cast("bigint").alias("fg_x"),
        "bg_xy",
        "fg_xy",
        F.coalesce("_bg_y", zero).cast("bigint").alias("bg_y"),
        F.coalesce("_fg_y", zero).cast("bigint").alias("fg_y"),
    )


def features_from_word_counts(word_counts_df: DataFrame, counts: DataFrame) -> DataFrame:
    """``bigram_features`` rebuilt by turning ``word_counts`` into columns (a cross-check)."""
    pivoted = word_counts_df.groupBy("phrase").agg(
        F.max(F.when(F.col("pos") == 0, F.col("bg_count"))).alias("bg_x"),
        F.max(F.when(F.col("pos") == 0, F.col("fg_count"))).alias("fg_x"),
        F.max(F.when(F.col("pos") == 1, F.col("bg_count"))).alias("bg_y"),
        F.max(F.when(F.col("pos") == 1, F.col("fg_count"))).alias("fg_y"),
    )
    own = bigram_rows(counts).select("phrase", F.col("bg_count").alias("bg_xy"), F.col("fg_count").alias("fg_xy"))
    return own.join(pivoted, "phrase", "left").select("phrase", "bg_x", "fg_x", "bg_xy", "fg_xy", "bg_y", "fg_y")
