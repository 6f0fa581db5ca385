"""Iterative graph algorithms over word-link tables, as DataFrame joins and aggregations.

Each round is one join and one aggregation over the edges; its result is checkpointed
(reliably, under the checkpoint root), so lineage stays short and a lost executor only
redoes the current round. Rounds continue until nothing changes (components) or the ranks
stop moving (PageRank); there is no fixed round limit. The tables of words are merge-joined: a
broadcast would take every one of them through the driver again in each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    forward = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.unionByName(backward).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``word, component``: the byte-least word reachable from each word (``src``/``dst`` edges).

    Min-label propagation with pointer jumping: every round a word takes the least label
    among itself and its neighbours, then the label of that label.
    """
    links = _undirected(edges).checkpoint(eager=True)
    labels = links.select(F.col("a").alias("word")).distinct().select("word", F.col("word").alias("label"))
    labels = labels.checkpoint(eager=True)
    while True:
        offered = links.join(labels.withColumnRenamed("word", "a").hint("merge"), "a").select(F.col("b").alias("word"), "label")
        best = labels.unionByName(offered).groupBy("word").agg(F.min("label").alias("label"))
        best = best.checkpoint(eager=True)
        via = best.select(F.col("word").alias("label"), F.col("label").alias("next"))
        jumped = best.join(via.hint("merge"), "label", "left").select(
            "word", F.least(F.col("label"), F.coalesce(F.col("next"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint(eager=True)
        previous = labels.select("word", F.col("label").alias("before"))
        changed = jumped.join(previous.hint("merge"), "word").filter(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("word", F.col("label").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """``word, rank``: PageRank over distinct directed ``src -> dst`` edges.

    Words without outgoing edges spread their rank evenly over all words. Iterates until
    the largest relative change of any rank is below ``tolerance``.
    """
    links = edges.select("src", "dst").distinct()
    words = links.select(F.col("src").alias("word")).unionByName(links.select(F.col("dst").alias("word"))).distinct()
    words = words.checkpoint(eager=True)
    n = words.count()
    if n == 0:
        return words.select("word", F.lit(None).cast("double").alias("rank"))
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = links.join(out.hint("merge"), "src").select("src", "dst", (1.0 / F.col("out")).alias("w")).checkpoint(eager=True)
    is_sink = F.col("out").isNull().alias("is_sink")
    ranks = words.join(out.withColumnRenamed("src", "word").hint("merge"), "word", "left").select("word", is_sink, F.lit(1.0 / n).alias("rank"))
    ranks = ranks.checkpoint(eager=True)
    dangling = ranks.filter("is_sink").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        flow = weighted.join(ranks.withColumnRenamed("word", "src").hint("merge"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("inflow")
        )
        new = ranks.join(flow.withColumnRenamed("dst", "word").hint("merge"), "word", "left").select(
            "word", "is_sink", F.col("rank").alias("before"),
            (F.lit((1.0 - damping) / n) + damping * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
        ).checkpoint(eager=True)
        moved, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("before")) / F.col("before")), F.coalesce(F.sum(F.when(F.col("is_sink"), F.col("rank"))), F.lit(0.0))
        ).first()
        ranks = new.drop("before")
        if moved < tolerance:
            return ranks.select("word", "rank")
