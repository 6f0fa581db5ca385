"""Word graphs of the positive-scoring 1960 phrases: word families and word centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.words import pieces
from keyphrase.operators.graph import connected_components, pagerank
from keyphrase.plans.score_jobs import scored_phrases


def phrase_links(scores: DataFrame) -> DataFrame:
    """``src, dst`` = (x, y) of each positive-scoring phrase of exactly two non-empty words."""
    p = pieces("phrase")
    two = scores.filter((F.col("score") > 0) & (F.size(p) == 2)).select(
        F.get(p, 0).alias("src"), F.get(p, 1).alias("dst")
    )
    return two.filter((F.col("src") != "") & (F.col("dst") != ""))


def phrase_word_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of words linked by the positive-scoring 1960 phrases they form together."""
    comps = connected_components(phrase_links(scored_phrases(spark, tables_dir)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("word", "component", "size")


def word_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the words in the graph of first-to-second word links of those phrases."""
    return pagerank(phrase_links(scored_phrases(spark, tables_dir)))
