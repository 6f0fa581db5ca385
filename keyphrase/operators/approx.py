"""Bounded-memory estimates: distinct counts, heavy hitters and score quantiles.

Distinct counts use HyperLogLog sketches; heavy hitters use mergeable Misra-Gries summaries
built per partition and added up; quantiles use Spark's
``percentile_approx`` sketch. None of them groups by phrase, so no shuffle grows with the
vocabulary.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCAB_RSD = 0.005  # relative standard deviation of the distinct-count estimates


def distinct_estimate(value: Column, rsd: float) -> Column:
    """Estimated number of different non-null values, by a sketch whose registers don't fill the aggregation's rows."""
    log_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log_registers)), F.lit(0))


def approx_corpus_stats(rows: DataFrame, fg: F.Column, rsd: float = VOCAB_RSD, distinct: Callable[[Column, float], Column] = F.approx_count_distinct) -> DataFrame:
    """The six corpus totals in one pass over stop-filtered rows (``phrase, period, n``).

    Token totals are exact sums; vocabulary sizes are HyperLogLog estimates. Both bigram
    sizes come from the same sketch, so they are equal, as the exact values are. ``distinct``
    estimates the number of different values.
    """
    big = F.col("phrase").contains(" ")
    bigrams = distinct(F.when(big, F.col("phrase")), rsd)
    return rows.agg(
        F.coalesce(F.sum(F.when(big & ~fg, F.col("n"))), F.lit(0)).cast("bigint").alias("total_bg_bigrams"),
        F.coalesce(F.sum(F.when(big & fg, F.col("n"))), F.lit(0)).cast("bigint").alias("total_fg_bigrams"),
        F.coalesce(F.sum(F.when(~big & fg, F.col("n"))), F.lit(0)).cast("bigint").alias("total_fg_unigrams"),
        bigrams.alias("_bigrams"),
        distinct(F.when(~big, F.col("phrase")), rsd).cast("bigint").alias("unique_fg_unigrams"),
    ).select(
        "total_bg_bigrams", "total_fg_bigrams", "total_fg_unigrams",
        F.col("_bigrams").cast("bigint").alias("unique_bg_bigrams"),
        F.col("_bigrams").cast("bigint").alias("unique_fg_bigrams"),
        "unique_fg_unigrams",
    )


def approx_vocabulary_by_period(rows: DataFrame, rsd: float = VOCAB_RSD) -> DataFrame:
    """Per period, estimated distinct unigram and bigram phrases (zero-count rows included)."""
    big = F.col("phrase").contains(" ")
    return rows.groupBy("period").agg(
        F.approx_count_distinct(F.when(~big, F.col("phrase")), rsd).cast("bigint").alias("approx_unigrams"),
        F.approx_count_distinct(F.when(big, F.col("phrase")), rsd).cast("bigint").alias("approx_bigrams"),
    )


def _misra_gries(batches, capacity: int):
    # Weighted Misra-Gries over one partition: keep at most `capacity` counters; when more are
    # held, subtract the (capacity+1)-th largest count from all and drop the non-positive ones.
    # Every count is then under-estimated by at most (partition weight) / (capacity + 1).
    summary = pd.Series(dtype="int64")
    for pdf in batches:
        batch = pdf.groupby("phrase", sort=False)["n"].sum()
        summary = summary.add(batch, fill_value=0).astype("int64")
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    if len(summary):
        yield pd.DataFrame({"phrase": summary.index.astype(str), "est": summary.to_numpy(dtype="int64")})


def heavy_hitters(weighted: DataFrame, capacity: int) -> DataFrame:
    """Estimated weights of the heavy items of (``phrase``, ``n``) rows.

    Partition summaries hold at most ``capacity`` counters each; adding them up keeps the
    total under-estimate within (total weight) / (capacity + 1) for every item.
    """
    def summarise(batches):
        yield from _misra_gries(batches, capacity)

    summaries = weighted.select("phrase", "n").mapInPandas(summarise, "phrase string, est long")
    return summaries.groupBy("phrase").agg(F.sum("est").cast("bigint").alias("est"))


def score_quantiles(scores: DataFrame, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``q, score`` for each requested quantile of the non-NULL scores (rank error 1/accuracy)."""
    probs = F.array(*[F.lit(float(q)) for q in qs])
    est = scores.filter(F.col("score").isNotNull()).agg(F.percentile_approx("score", probs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "score")).select(
        F.element_at(probs, F.col("i") + 1).alias("q"), "score"
    )


def count_min_sketch(rows: DataFrame, key: str, weight: str, depth: int = 5, width: int = 1 << 16, seed: int = 11) -> DataFrame:
    """A weighted count-min sketch as a ``row, bucket, total`` table of at most depth*width cells."""
    hashed = rows.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.col(key), F.lit(seed + i)), F.lit(width)).alias("bucket")) for i in range(depth)])).alias("h"),
        F.col(weight).alias("w"),
    )
    return hashed.groupBy("h.row", "h.bucket").agg(F.sum("w").alias("total"))


def count_min_estimate(sketch: DataFrame, keys: DataFrame, key: str, out: str, depth: int = 5, width: int = 1 << 16, seed: int = 11) -> DataFrame:
    """Each key with its sketch estimate (the least of its ``depth`` cells; never below the truth)."""
    probes = keys.select(
        key, F.explode(F.array(*[F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.col(key), F.lit(seed + i)), F.lit(width)).alias("bucket")) for i in range(depth)])).alias("h")
    ).select(key, "h.row", "h.bucket")
    found = probes.join(sketch, ["row", "bucket"], "left").groupBy(key).agg(F.min(F.coalesce("total", F.lit(0))).cast("bigint").alias(out))
    return keys.join(found, key, "left")
