"""Human judgments of phrases: agreement, precision at k and the best score cut-off.

The judgments table is a fixed-size input (it does not grow with the corpus); everything
that ranks or windows over judged phrases works on that bounded set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def judgment_agreement(judgments: DataFrame) -> DataFrame:
    """Per (phrase, foreground) as typed: judgments, distinct judges, acceptances and share."""
    return judgments.groupBy("phrase", "foreground").agg(
        F.count(F.lit(1)).alias("judgments"),
        F.count_distinct("judge").alias("judges"),
        F.count_if(F.col("verdict") == 1).cast("bigint").alias("accepted"),
    ).withColumn("accepted_share", F.col("accepted") / F.col("judgments"))


def phrase_labels(judgments: DataFrame, foreground: str = "1960") -> DataFrame:
    """Per judged phrase of ``foreground``: label 1 when more than half its verdicts are 1."""
    mine = judgments.filter(F.col("foreground") == foreground)
    return mine.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("judgments"), F.count_if(F.col("verdict") == 1).alias("accepted")
    ).select("phrase", (F.col("accepted") * 2 > F.col("judgments")).cast("int").alias("label"))


def precision_at_k(ranked: DataFrame, labels: DataFrame, ks: Sequence[int] = (10, 20, 50, 100)) -> DataFrame:
    """For each k: judged and accepted phrases among the top k (``rank`` column), precision."""
    joined = ranked.join(labels, "phrase", "left")
    aggs = []
    for k in ks:
        top = F.col("rank") <= k
        aggs.append(F.count_if(top & F.col("label").isNotNull()).cast("bigint").alias(f"j{k}"))
        aggs.append(F.count_if(top & (F.col("label") == 1)).cast("bigint").alias(f"a{k}"))
    row = joined.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).cast("int").alias("k"), F.col(f"j{k}").alias("judged"), F.col(f"a{k}").alias("accepted"))
        for k in ks
    ])).alias("r")
    return row.select(stacked).select("r.k", "r.judged", "r.accepted", (F.col("r.accepted") / F.col("r.k")).alias("precision"))


def best_threshold(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """The score cut-off with the highest F1 over judged phrases (ties to the higher cut-off).

    Phrases at or above the cut-off are predicted to be phrases. Running counts over the
    judged phrases, sorted by score, give tp and fp at every candidate at once.
    """
    judged = scores.filter(F.col("score").isNotNull()).join(labels, "phrase").select("score", "label")
    per_score = judged.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    down = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    cum = per_score.select(
        "score",
        F.sum("pos").over(down).alias("tp"),
        F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(everything).alias("p_all"),
        (F.sum("pos").over(everything) + F.sum("neg").over(everything)).alias("judged"),
    )
    fn = F.col("p_all") - F.col("tp")
    denom = 2 * F.col("tp") + F.col("fp") + fn
    out = cum.select(
        F.col("score").alias("threshold"),
        F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / denom).alias("f1"),
        F.when(F.col("tp") + F.col("fp") == 0, F.lit(None)).otherwise(F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
        F.when(F.col("tp") + fn == 0, F.lit(None)).otherwise(F.col("tp") / (F.col("tp") + fn)).cast("double").alias("recall"),
        F.col("judged").cast("bigint").alias("judged"),
    )
    return out.orderBy(F.col("f1").desc(), F.col("threshold").desc()).limit(1)
