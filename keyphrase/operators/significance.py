"""Phrases whose use differs between two sides by more than chance.

Every phrase gets a log-likelihood ratio test of its share of texts. With many phrases some pass any
fixed limit by chance, so the limit is set by the false-discovery rate: a global step-up rule, reached
here by repeated counting instead of a sort of all phrases.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from keyphrase.plans.common import materialise


@F.arrow_udf(DoubleType())
def chance(g2: pa.Array) -> pa.Array:
    """The chance that a chi-squared value with one degree of freedom reaches ``g2``."""
    return pa.array([math.erfc(math.sqrt(value / 2)) for value in g2.to_pylist()], pa.float64())


def log_likelihood_ratio(fg: Column, bg: Column, fg_texts: int, bg_texts: int) -> Column:
    """``g2`` of the four cells: texts of each side that hold the phrase or don't."""
    total = fg_texts + bg_texts
    cells = [(fg, fg_texts, fg + bg), (bg, bg_texts, fg + bg), (fg_texts - fg, fg_texts, total - fg - bg), (bg_texts - bg, bg_texts, total - fg - bg)]
    terms = [F.when(n > 0, n * F.ln(n * F.lit(float(total)) / (F.lit(float(side)) * row))).otherwise(0.0) for n, side, row in cells]
    return F.greatest(2 * sum(terms, F.lit(0.0)), F.lit(0.0))


def step_up_limit(tests: DataFrame, rate: float) -> float:
    """The least ``g2`` that passes, given rows ``g2, p, n`` of ``n`` equal tests; infinite if none does.

    Of m tests in order of p, all up to the last position k with p <= rate * k / m pass. Starting from
    k = m, the number of tests within the limit of k is the next k, until it stays.
    """
    total = tests.agg(F.sum("n")).first()[0] or 0
    count, least = total, math.inf
    while count:
        passed = tests.filter(F.col("p") <= rate * count / total).agg(F.sum("n").alias("n"), F.min("g2").alias("g2")).first()
        if passed.n == count:
            return passed.g2
        count = passed.n or 0
    return least


def significant_phrases(texts: DataFrame, phrases: Column, is_foreground: str = "is_foreground", rate: float = 0.05) -> DataFrame:
    """``phrase, fg_texts, bg_texts, g2, is_typical`` of the phrases that pass the false-discovery rate.

    ``phrases`` is the array of different phrases of a text. ``is_typical`` tells phrases that are more
    common in the foreground from those that are rarer there.
    """
    side = F.col(is_foreground)
    shown = texts.agg(F.count_if(side), F.count_if(~side)).first()
    counts = texts.select(side.alias("fg"), F.explode(phrases).alias("phrase")).groupBy("phrase").agg(
        F.count_if("fg").alias("fg_texts"), F.count_if(~F.col("fg")).alias("bg_texts")
    )
    g2 = log_likelihood_ratio(F.col("fg_texts"), F.col("bg_texts"), *shown)
    scored = materialise(counts.withColumn("g2", g2), "significant_phrases")
    tests = scored.groupBy("g2").agg(F.count(F.lit(1)).alias("n"))
    limit = step_up_limit(materialise(tests.withColumn("p", chance("g2")), "significance_tests"), rate)
    typical = F.col("fg_texts") * shown[1] > F.col("bg_texts") * shown[0]
    return scored.filter(F.col("g2") >= limit).withColumn("is_typical", typical)
