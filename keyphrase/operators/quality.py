"""A learned phrase-quality score from human judgments.

Logistic regression (Spark ML) on the judged phrases. Raw scores are tiny and heavy-tailed, so
each feature is the phrase's standing: the share of judged phrases it reaches or passes. The fitted
model is a few rows of numbers and is applied to every bigram by built-in functions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("score", "phraseness", "informativeness")
STEPS = 100


def standing(value: Column | str, cuts: list[float]) -> Column:
    """Share of the ascending ``cuts`` that ``value`` reaches, from 0 to 1."""
    value = F.col(value) if isinstance(value, str) else value
    return F.size(F.filter(F.lit(cuts), lambda cut: cut <= value)) / len(cuts)


def learn_weights(labelled: DataFrame, reg: float = 0.02) -> DataFrame:
    """``feature, weight, cuts`` rows (plus ``intercept``) fitted on ``label`` of judged phrases."""
    at = [i / STEPS for i in range(1, STEPS)]
    cuts = labelled.agg(*[F.percentile_approx(name, at).alias(name) for name in FEATURES]).first()
    placed = labelled.select("label", *[standing(name, cuts[name]).alias(name) for name in FEATURES])
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(placed)
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg, standardization=True).fit(assembled)
    rows = [(name, float(w), cuts[name]) for name, w in zip(FEATURES, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept), None))
    return labelled.sparkSession.createDataFrame(rows, "feature string, weight double, cuts array<double>")


def predicted_acceptance(weights: DataFrame) -> Column:
    """Probability that judges accept a phrase, from its scores and the rows of ``learn_weights``."""
    z = F.lit(0.0)
    for row in weights.collect():
        z = z + row.weight * (standing(row.feature, row.cuts) if row.cuts else F.lit(1.0))
    return 1.0 / (1.0 + F.exp(-z))
