"""Periods in which the use of a phrase changed abruptly.

A phrase's periods are divided into runs of constant use. Each run fits its texts by a binomial share;
more runs always fit better, so every change costs the logarithm of the number of texts. The best
division is found by dynamic programming over all runs, for a whole batch of phrases at a time in numpy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIE = 1e-9


def binomial_fit(holding: Column, texts: Column) -> Column:
    """Log likelihood of ``holding`` out of ``texts``, when the share is their own."""
    rest = texts - holding
    term = lambda n: F.when(n > 0, n * F.ln(n / texts)).otherwise(0.0)
    return F.when(texts > 0, term(holding) + term(rest)).otherwise(0.0)


def run_fits(holding: np.ndarray, texts: np.ndarray | int) -> np.ndarray:
    """The same in numpy, for one run of many phrases."""
    if not texts:
        return np.zeros(len(holding))
    share = holding / texts
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.where(holding > 0, holding * np.log(share), 0.0)
        return found + np.where(holding < texts, (texts - holding) * np.log(1 - share), 0.0)


def first_periods(holding: np.ndarray, texts: np.ndarray, price: float) -> np.ndarray:
    """For each phrase (row) and period, where the run that begins there ends in the best division.

    Equally good divisions: the fewest changes win, then the earliest first change and so on.
    """
    rows, size = holding.shape
    sums = np.concatenate([np.zeros((rows, 1), np.int64), np.cumsum(holding, axis=1)], axis=1)
    upto = np.append(0, np.cumsum(texts))
    best, changes = np.zeros((rows, size + 1)), np.zeros((rows, size + 1), np.int64)
    ends = np.zeros((rows, size), np.int64)
    for begin in range(size - 1, -1, -1):
        for end in range(begin + 1, size + 1):
            value = run_fits(sums[:, end] - sums[:, begin], int(upto[end] - upto[begin])) + best[:, end]
            count = changes[:, end] + (end < size)
            value -= price if end < size else 0.0
            if end == begin + 1:
                top, fewest, chosen = value, count, np.full(rows, end)
                continue
            better = (value > top + TIE) | ((value >= top - TIE) & (count < fewest))
            top, fewest, chosen = np.where(better, value, top), np.where(better, count, fewest), np.where(better, end, chosen)
        best[:, begin], changes[:, begin], ends[:, begin] = top, fewest, chosen
    return ends


def find_changes(holding: np.ndarray, texts: np.ndarray, price: float) -> list[list[dict]]:
    """The changes of each phrase: the first period of the new run and the shares before and after it."""
    ends = first_periods(holding, texts, price)
    out = []
    for counts, stops in zip(holding, ends):
        runs, begin = [], 0
        while begin < len(texts):
            end = int(stops[begin])
            shown = int(texts[begin:end].sum())
            runs.append((begin, int(counts[begin:end].sum()) / shown if shown else None))
            begin = end
        out.append([{"period": b, "before": x, "after": y} for (_, x), (b, y) in zip(runs, runs[1:])])
    return out


def phrase_changes(texts: DataFrame, phrases: Column, periods: Sequence[str], period: str = "period") -> DataFrame:
    """``phrase, period, share_before, share_after``: one row per abrupt change of a phrase's share of texts.

    ``phrases`` is the array of different phrases of a text. Only texts of one of the ``periods``, given in
    order of time, count. Phrases that could not gain a change even if every period had its own share are
    set aside before the search.
    """
    labels = list(periods)
    used = texts.filter(F.col(period).isin(labels))
    sizes = {r[period]: r["n"] for r in used.groupBy(period).agg(F.count(F.lit(1)).alias("n")).collect()}
    shown = np.array([sizes.get(label, 0) for label in labels], np.int64)
    price = float(np.log(max(shown.sum(), 1)))
    counted = used.select(period, F.explode(phrases).alias("phrase")).groupBy("phrase").agg(
        *(F.count_if(F.col(period) == label).alias(f"n{i}") for i, label in enumerate(labels))
    )
    apart = sum((binomial_fit(F.col(f"n{i}"), F.lit(int(n))) for i, n in enumerate(shown)), F.lit(0.0))
    whole = binomial_fit(sum((F.col(f"n{i}") for i in range(len(labels))), F.lit(0)), F.lit(int(shown.sum())))
    hopeful = counted.filter(apart - whole > price - 1e-6)

    @F.arrow_udf("array<struct<period:int,before:double,after:double>>")
    def changes(counts: pa.Array) -> pa.Array:
        holding = counts.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(shown))
        kind = pa.list_(pa.struct([("period", pa.int32()), ("before", pa.float64()), ("after", pa.float64())]))
        return pa.array(find_changes(holding, shown, price), kind)

    arrays = hopeful.select("phrase", F.array(*(f"n{i}" for i in range(len(labels)))).alias("counts"))
    found = arrays.select("phrase", F.explode(changes("counts")).alias("c"))
    return found.select(
        "phrase", F.get(F.array(*map(F.lit, labels)), F.col("c.period")).alias(period), F.col("c.before").alias("share_before"), F.col("c.after").alias("share_after")
    )
