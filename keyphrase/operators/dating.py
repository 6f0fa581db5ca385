"""Guess the period of texts from their phrases.

A naive Bayes model over phrase counts per period. A labelled text is judged as if it had not been
counted: its own occurrences are taken off the counts of its period, so that wrong labels show.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyphrase.plans.common import materialise

LOG_DIGITS = 6


def date_texts(texts: DataFrame, phrases: Column, keys: Sequence[str], period: str = "period") -> DataFrame:
    """The ``keys`` and ``period`` of every text with its likeliest period ``guess`` and its ``log_prob``.

    ``phrases`` is the array of all phrases of a text, repeats included. Only occurrences of phrases that
    another labelled text holds too are used; texts without any are left out. Candidates are the labels of
    texts with a phrase. They become columns, so there should be dozens of them, not thousands. Of guesses
    equal to six digits the first label in byte order wins.
    """
    labels_of = F.col(period)
    own = materialise(
        texts.select(*keys, period, F.explode(phrases).alias("phrase")).groupBy(*keys, period, "phrase").agg(F.count(F.lit(1)).alias("k")), "text_phrases"
    )
    labelled = own.filter(labels_of.isNotNull())
    totals = {r[period]: r["n"] for r in labelled.groupBy(period).agg(F.sum("k").alias("n")).collect()}
    labels = sorted(totals, key=lambda label: label.encode())
    counts = materialise(labelled.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("holders"),
        *(F.sum(F.when(labels_of == label, F.col("k")).otherwise(0)).alias(f"n{i}") for i, label in enumerate(labels)),
    ), "phrase_periods")
    vocabulary = counts.count()

    is_own = [F.coalesce(labels_of == label, F.lit(False)) for label in labels]
    used = F.col("holders") > labels_of.isNotNull().cast("int")
    terms = [F.col("k") * F.ln(F.col(f"n{i}") + 1 - F.when(mine, F.col("k")).otherwise(0)) for i, mine in enumerate(is_own)]
    sums = own.join(counts, "phrase").groupBy(*keys, period).agg(
        F.sum("k").alias("all"),
        F.coalesce(F.sum(F.when(used, F.col("k"))), F.lit(0)).alias("used"),
        *(F.sum(F.when(used, term)).alias(f"s{i}") for i, term in enumerate(terms)),
    ).filter("used > 0")
    logs = F.array(*(
        F.col(f"s{i}") - F.col("used") * F.ln(F.lit(float(totals[label] + vocabulary)) - F.when(mine, F.col("all")).otherwise(0))
        for i, (label, mine) in enumerate(zip(labels, is_own))
    )) if labels else F.array().cast("array<double>")
    rounded = F.transform("logs", lambda value: F.round(value, LOG_DIGITS))
    best = F.array_position(rounded, F.array_max(rounded)).cast("int") - 1
    found = sums.withColumn("logs", logs).withColumn("best", best)
    guess = F.get(F.array(*map(F.lit, labels)).cast("array<string>"), F.col("best"))
    return found.select(*keys, period, guess.alias("guess"), F.get("logs", F.col("best")).alias("log_prob"))
