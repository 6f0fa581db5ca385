"""Phrase use over time, from per-phrase arrays of counts in a fixed list of periods.

The arrays come from ``foregrounds.foreground_counts``: ``phrase`` and ``fg``, the phrase's count
in each period of the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_divergence(counts: DataFrame, periods: Sequence[str]) -> DataFrame:
    """``foreground, background, divergence`` for every ordered pair of different periods.

    The Kullback-Leibler divergence of the add-one smoothed phrase distributions. With c the
    smoothed count and S its sum, it is sum(c_f * (ln c_f - ln c_b)) / S_f - ln S_f + ln S_b, so a
    single aggregation gives all pairs. NULL when there are no phrases.
    """
    size = len(periods)
    labels = F.array(*[F.lit(p) for p in periods])
    smoothed = counts.select(F.transform("fg", lambda n: n.cast("double") + 1.0).alias("c"))
    smoothed = smoothed.withColumn("logs", F.transform("c", lambda c: F.ln(c)))
    rows = smoothed.select("c", "logs", F.posexplode("c").alias("f", "own"))
    own_log = F.get("logs", F.col("f"))
    sums = rows.groupBy("f").agg(
        F.array(*[F.sum(F.col("own") * (own_log - F.get("logs", F.lit(b)))) for b in range(size)]).alias("gap"),
        F.array(*[F.sum(F.get("c", F.lit(b))) for b in range(size)]).alias("total"),
    )
    pairs = sums.select("f", "total", F.posexplode("gap").alias("b", "gap"))
    own_total, other_total = F.get("total", F.col("f")), F.get("total", F.col("b"))
    found = pairs.select("f", "b", (F.col("gap") / own_total - F.ln(own_total) + F.ln(other_total)).alias("divergence"))
    grid = counts.sparkSession.range(size * size).select(
        F.expr(f"int(id div {size})").alias("f"), (F.col("id") % size).cast("int").alias("b")
    )
    return grid.where("f != b").join(found, ["f", "b"], "left").select(
        F.get(labels, F.col("f")).alias("foreground"), F.get(labels, F.col("b")).alias("background"), "divergence"
    )


def phrase_lifespans(counts: DataFrame, periods: Sequence[str]) -> DataFrame:
    """The first, last and most popular period of every phrase used in one of ``periods``.

    Popularity is the phrase's share of all counts of the period; the earliest period wins a tie.
    ``periods`` must be in order of time. The totals are one number per period, read once.
    """
    sums = [F.coalesce(F.sum(F.get("fg", F.lit(i))), F.lit(0)).alias(f"p{i}") for i in range(len(periods))]
    totals = F.array(*[F.lit(total).cast("bigint") for total in counts.agg(*sums).first()])
    labels = F.array(*[F.lit(p) for p in periods])
    lives = counts.select(
        "phrase",
        F.transform("fg", lambda n: n > 0).alias("used"),
        F.zip_with("fg", totals, lambda n, total: F.when(total > 0, n / total).otherwise(0.0)).alias("shares"),
    ).filter(F.array_contains("used", True))
    first = F.array_position("used", True)
    last = F.lit(len(periods) + 1) - F.array_position(F.reverse("used"), True)
    peak = F.array_max("shares")
    return lives.select(
        "phrase",
        F.element_at(labels, first.cast("int")).alias("first_decade"),
        F.element_at(labels, last.cast("int")).alias("last_decade"),
        F.size(F.filter("used", lambda u: u)).alias("decades"),
        F.element_at(labels, F.array_position("shares", peak).cast("int")).alias("peak_decade"),
        peak.alias("peak_share"),
    )
