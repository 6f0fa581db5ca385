"""Learned phrase quality: weights fitted on the judgments, then applied to every bigram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.operators import judgments as J
from keyphrase.operators import quality as Q
from keyphrase.operators.ordering import rank_rows
from keyphrase.plans.score_jobs import scored_phrases
from keyphrase.sources import read_table


def judged_scores(spark: SparkSession, tables_dir: str, scores: DataFrame) -> DataFrame:
    """The scored phrases that people judged for 1960, with ``label`` 1.0 when most accept them."""
    labels = J.phrase_labels(read_table(spark, tables_dir, "phrase_judgments"), "1960")
    return scores.where("score is not null").join(labels, "phrase").withColumn("label", F.col("label").cast("double"))


def learn_score_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of score, phraseness and informativeness that best predict acceptance."""
    return Q.learn_weights(judged_scores(spark, tables_dir, scored_phrases(spark, tables_dir)))


def predict_phrase_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored bigram with its predicted acceptance, ranked best first, then by plain score."""
    scores = scored_phrases(spark, tables_dir)
    weights = Q.learn_weights(judged_scores(spark, tables_dir, scores))
    predicted = scores.where("score is not null").select("phrase", "score", Q.predicted_acceptance(weights).alias("p_accept"))
    order = [F.col("p_accept").desc(), F.col("score").desc(), F.col("phrase").asc()]
    return rank_rows(predicted, order).select("rank", "phrase", "score", "p_accept")
