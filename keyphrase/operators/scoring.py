"""Log probabilities, scores, ranking and de-duplication of score rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyphrase.functions import scores as S
from keyphrase.schemas import CORPUS_STATS_COLUMNS


def corpus_stats_values(stats: DataFrame) -> dict[str, int | None]:
    """Fetch the one-row totals table to the driver (six numbers, size checked)."""
    rows = stats.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"corpus_stats must hold exactly one row, found {len(rows)}")
    return {name: rows[0][name] for name in CORPUS_STATS_COLUMNS}


def attach_corpus_stats(features: DataFrame, stats: Mapping[str, int | None]) -> DataFrame:
    """Give every row the six corpus totals as constant columns."""
    lits = S.stat_literals(stats)
    return features.select("*", *[lits[name].alias(name) for name in CORPUS_STATS_COLUMNS])


def with_log_probs(df: DataFrame, stats: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``log_p_fg``, ``log_p_indep`` and ``log_p_bg`` from feature and total columns."""
    t = stats or S.stat_columns()
    return df.select(
        "*",
        S.log_p_fg(F.col("fg_xy"), t).alias("log_p_fg"),
        S.log_p_indep(F.col("fg_x"), F.col("fg_y"), t).alias("log_p_indep"),
        S.log_p_bg(F.col("bg_xy"), t).alias("log_p_bg"),
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Add ``phraseness``, ``informativeness`` and their sum ``score`` from the log probabilities."""
    ph = S.phraseness(F.col("log_p_fg"), F.col("log_p_indep"))
    inf = S.informativeness(F.col("log_p_fg"), F.col("log_p_bg"))
    return df.select("*", ph.alias("phraseness"), inf.alias("informativeness")).withColumn(
        "score", F.col("phraseness") + F.col("informativeness")
    )


def score_features(features: DataFrame, stats: Mapping[str, int | None]) -> DataFrame:
    """``phrase, score, phraseness, informativeness`` for every feature row."""
    scored = with_scores(with_log_probs(attach_corpus_stats(features, stats)))
    return scored.select("phrase", "score", "phraseness", "informativeness")


def dedupe_scores(scores: DataFrame, keys: tuple[str, ...] = ("phrase",)) -> DataFrame:
    """One row per key, chosen deterministically (the greatest score struct)."""
    value_cols = [c for c in scores.columns if c not in keys]
    kept = F.max(F.struct(*value_cols)).alias("_kept")
    return scores.groupBy(*keys).agg(kept).select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in value_cols])


def top_k(scores: DataFrame, k: int, by: str = "score") -> DataFrame:
    """The ``k`` rows with the highest non-NULL ``by``, ties by phrase byte order, ranked 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of k rows per task,
    so no task ever sorts the whole table.
    """
    best = scores.filter(F.col(by).isNotNull()).orderBy(F.col(by).desc(), F.col("phrase").asc()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col(by).desc(), F.col("phrase").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *[c for c in scores.columns])


def top_k_per_group(scores: DataFrame, group: str, k: int, by: str = "score") -> DataFrame:
    """Per group, the ``k`` best rows by ``by`` (ties by phrase), ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so each
    task sends at most k rows per group; a large group is never sorted in one task.
    """
    w = Window.partitionBy(group).orderBy(F.col(by).desc(), F.col("phrase").asc())
    ranked = scores.filter(F.col(by).isNotNull()).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), *[c for c in scores.columns if c != group])
