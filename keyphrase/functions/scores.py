"""Smoothed log probabilities and the three phrase scores.

Natural logarithms, add-one smoothing. Spark's ``ln`` is NULL for zero or negative input, and
NULL spreads to every value that needs it. Counts are widened to double before adding, so a
count near 2^63 cannot overflow.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column) -> Column:
    return c.cast("double")


def log_p_fg(fg_xy: Column, stats: Mapping[str, Column]) -> Column:
    """ln(Cxy + 1) - ln(totalFgBigrams + uniqueFgBigrams)."""
    return F.ln(_d(fg_xy) + 1.0) - F.ln(_d(stats["total_fg_bigrams"]) + _d(stats["unique_fg_bigrams"]))


def log_p_indep(fg_x: Column, fg_y: Column, stats: Mapping[str, Column]) -> Column:
    """ln(Cx + 1) - ln(D) + ln(Cy + 1) - ln(D), D = totalFgUnigrams + uniqueFgUnigrams."""
    d = F.ln(_d(stats["total_fg_unigrams"]) + _d(stats["unique_fg_unigrams"]))
    return F.ln(_d(fg_x) + 1.0) - d + F.ln(_d(fg_y) + 1.0) - d


def log_p_bg(bg_xy: Column, stats: Mapping[str, Column]) -> Column:
    """ln(Bxy + 1) - ln(totalBgBigrams + uniqueBgBigrams)."""
    return F.ln(_d(bg_xy) + 1.0) - F.ln(_d(stats["total_bg_bigrams"]) + _d(stats["unique_bg_bigrams"]))


def phraseness(lp_fg: Column, lp_indep: Column) -> Column:
    """Pointwise KL divergence of the bigram against independence of its words."""
    return F.exp(lp_fg) * (lp_fg - lp_indep)


def informativeness(lp_fg: Column, lp_bg: Column) -> Column:
    """Pointwise KL divergence of the foreground against the background."""
    return F.exp(lp_fg) * (lp_fg - lp_bg)


def stat_literals(values: Mapping[str, int | None]) -> dict[str, Column]:
    """Corpus totals known on the driver, as typed literals (Catalyst folds them)."""
    return {name: F.lit(value).cast("bigint") for name, value in values.items()}


def stat_columns(prefix: str = "") -> dict[str, Column]:
    """Corpus totals carried as columns, for per-run or per-foreground totals."""
    from keyphrase.schemas import CORPUS_STATS_COLUMNS

    return {name: F.col(prefix + name) for name in CORPUS_STATS_COLUMNS}
