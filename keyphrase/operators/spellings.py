"""Match misspelt, misread and differently typed phrases to their most frequent spelling.

Two spellings match when they differ in case, accents' form, punctuation and spaces alone, or, if they are
long enough, in one letter. Every spelling is filed under keys that it shares with exactly those that one
such edit leads to: the text without a letter, and the text with two neighbouring letters in order. The
most frequent spelling under each key is found by an aggregation, so no pair of spellings is ever built.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyphrase.plans.common import materialise

LEAST_CHARS = 10


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Letters and their accents as single characters where Unicode has one (form C)."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def plain_form(phrase: Column | str) -> Column:
    """Lower-cased letters, marks, numbers and single spaces of a phrase."""
    kept = F.regexp_replace(composed(F.lower(phrase)), r"[^\p{L}\p{M}\p{N} ]", "")
    return F.trim(F.regexp_replace(kept, " +", " "))


def edit_keys(plain: Column) -> Column:
    """Keys of a plain form: ``kind, slot, key``, the ``side`` it stands on and the side of its matches.

    Forms that share a text without the letter in the same slot differ by that letter, and forms that share
    a text with the letters of one slot in order by their exchange. A form that lacks a letter is itself
    the shortened text: there the shorter form stands on side 0 and the longer ones on side 1.
    """
    part = lambda begin, size: F.substring(plain, begin, size)
    letter = lambda at: part(at, F.lit(1)).rlike(r"^\p{L}$")
    key = lambda kind, slot, text, side, match: F.struct(
        F.lit(kind).alias("kind"), slot.alias("slot"), text.alias("key"), F.lit(side).alias("side"), F.lit(match).alias("match")
    )
    size = F.length(plain)
    without = lambda at: F.concat(part(F.lit(1), at - 1), part(at + 1, size))

    def in_order(at: Column) -> Column:
        one, two = part(at, F.lit(1)), part(at + 1, F.lit(1))
        return F.concat(part(F.lit(1), at - 1), F.least(one, two), F.greatest(one, two), part(at + 2, size))

    slots = F.sequence(F.lit(1), size)
    letters = F.filter(slots, letter)
    neighbours = F.filter(slots, lambda at: letter(at) & letter(at + 1))
    return F.concat(
        F.array(key("length", F.lit(0), plain, 0, 1)),
        F.transform(letters, lambda at: key("length", F.lit(0), without(at), 1, 0)),
        F.transform(letters, lambda at: key("letter", at, without(at), 0, 0)),
        F.transform(neighbours, lambda at: key("order", at, in_order(at), 0, 0)),
    )


def match_spellings(counts: DataFrame) -> DataFrame:
    """``phrase, main_phrase, n, main_n`` of every phrase that has a more frequent spelling, from ``phrase, n``.

    Spellings of equal counts go to the first in byte order. Matches aren't chained: the main spelling may
    have another itself. Phrases without a letter or digit are left out.
    """
    # the least of these is the most frequent spelling
    standing = F.struct((-F.col("n")).alias("minus_n"), "phrase")
    phrases = counts.select("phrase", "n", plain_form("phrase").alias("plain")).filter("plain <> ''")
    phrases = materialise(phrases.withColumn("best", F.min(standing).over(Window.partitionBy("plain"))), "plain_phrases")
    forms = phrases.filter((F.col("phrase") == F.col("best.phrase")) & (F.length("plain") >= LEAST_CHARS)).select("plain", "best")
    keyed = forms.select("plain", "best", F.explode(edit_keys(F.col("plain"))).alias("k")).select("plain", "best", "k.*")
    alike = Window.partitionBy("kind", "slot", "key")
    offers = [F.min(F.when(F.col("side") == side, F.col("best"))).over(alike) for side in (0, 1)]
    offered = keyed.withColumn("offer", F.when(F.col("match") == 0, offers[0]).otherwise(offers[1])).filter("offer < best")
    near = offered.groupBy("plain").agg(F.min("offer").alias("near"))
    main = F.coalesce("near", "best")
    found = phrases.join(near.hint("merge"), "plain", "left").withColumn("main", main).filter(F.col("phrase") != F.col("main.phrase"))
    return found.select("phrase", F.col("main.phrase").alias("main_phrase"), "n", (-F.col("main.minus_n")).alias("main_n"))
