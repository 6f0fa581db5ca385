"""Jobs that read all passages, those of both passage tables, as one collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.words import has_stop_word, text_bigrams
from keyphrase.operators import change_points, dating, repeats, significance
from keyphrase.operators.counts import DEFAULT_FOREGROUND
from keyphrase.operators.foregrounds import decade_labels
from keyphrase.session import spread_scan
from keyphrase.sources import read_table

COLLECTIONS = ("passages", "serial_passages")


def all_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``collection, passage_id, decade, text`` of every passage that has a text."""
    parts = [
        spread_scan(read_table(spark, tables_dir, name)).select(F.lit(name).alias("collection"), "passage_id", "decade", "text")
        for name in COLLECTIONS
    ]
    return parts[0].unionByName(parts[1]).filter("text is not null")


def all_bigrams(text: str = "text") -> Column:
    """The bigrams of a text without those that hold a stop word."""
    return F.filter(text_bigrams(text), lambda phrase: ~has_stop_word(phrase))


def different_bigrams(text: str = "text") -> Column:
    """The same, each bigram once."""
    return F.array_distinct(all_bigrams(text))


def phrase_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decades in which the share of passages that hold a bigram rose or fell abruptly."""
    return change_points.phrase_changes(all_passages(spark, tables_dir), different_bigrams(), decade_labels(), "decade")


def significant_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigrams more common or rarer in the different texts of 1960 than in others, by more than chance.

    About one in twenty of the listed phrases may be there by chance.
    """
    labelled = all_passages(spark, tables_dir).filter("decade is not null")
    texts = labelled.select("text", (F.col("decade") == DEFAULT_FOREGROUND).alias("is_foreground")).distinct()
    return significance.significant_phrases(texts, different_bigrams())


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phrase of three or more words that recurs in the passages, however long."""
    return repeats.repeated_phrases(all_passages(spark, tables_dir))


def date_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest decade of every passage, labelled or not, by its bigrams."""
    return dating.date_texts(all_passages(spark, tables_dir), all_bigrams(), ["collection", "passage_id"], "decade")
