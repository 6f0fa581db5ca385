"""Bursts: runs of days on which unusually many new texts hold the same phrase.

On a usual day a phrase is held by its share of all texts, within a burst by twice that share. Each
burst costs the logarithm of the number of days, so that single odd days don't count. The best runs
are found by dynamic programming over the days, for a whole batch of phrases at a time in numpy.
"""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-9
FOUND = "array<struct<first:int,last:int,texts:bigint,strength:double>>"


def burst_days(gains: np.ndarray, price: float) -> np.ndarray:
    """Which days (columns) lie in a burst of each phrase (row), for the greatest total gain.

    Equally good choices: the fewest days in bursts win, then the earliest ones.
    """
    rows, size = gains.shape
    # best total and days from a day on, when the day before was outside (0) or in a burst (1)
    total, days = np.zeros((2, rows)), np.zeros((2, rows), np.int64)
    enters = np.zeros((2, rows, size), bool)
    for day in range(size - 1, -1, -1):
        inside, count = gains[:, day] + total[1], days[1] + 1
        new = []
        for before in (0, 1):
            value = inside - (0.0 if before else price)
            better = (value > total[0] + TIE) | ((value >= total[0] - TIE) & (count <= days[0]))
            enters[before, :, day] = better
            new.append((np.where(better, value, total[0]), np.where(better, count, days[0])))
        total, days = (np.array(part) for part in zip(*new))
    state, found = np.zeros(rows, np.int64), np.zeros((rows, size), bool)
    for day in range(size):
        found[:, day] = enters[state, np.arange(rows), day]
        state = found[:, day].astype(np.int64)
    return found


def find_bursts(holding: np.ndarray, texts: np.ndarray) -> list[list[dict]]:
    """The bursts of each phrase (row), given the texts of each day and those that hold the phrase."""
    price = float(np.log(len(texts)))
    share = holding.sum(axis=1, keepdims=True) / texts.sum()
    gains = holding * np.log(2) + (texts - holding) * np.log((1 - 2 * share) / (1 - share))
    out = []
    for counts, gain, inside in zip(holding, gains, burst_days(gains, price)):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
        out.append([
            {"first": int(a), "last": int(b) - 1, "texts": int(counts[a:b].sum()), "strength": float(gain[a:b].sum() - price)}
            for a, b in zip(edges[::2], edges[1::2])
        ])
    return out


def phrase_bursts(daily: DataFrame, totals: dict[datetime.date, int]) -> DataFrame:
    """``phrase, first_day, last_day, texts, strength`` of every burst.

    ``daily`` has the texts ``n`` that hold a ``phrase`` on a ``day``, ``totals`` all texts of each day.
    Phrases in half of all texts or more have no bursts, nor have those too rare to pay for one.
    """
    first = min(totals, default=datetime.date(1970, 1, 1))
    size = (max(totals, default=first) - first).days + 1
    texts = np.zeros(size, np.int64)
    for day, n in totals.items():
        texts[(day - first).days] = n

    @F.arrow_udf(FOUND)
    def bursts(days: pa.Array) -> pa.Array:
        holding = np.zeros((len(days), size), np.int64)
        row = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy(zero_copy_only=False))
        entries = days.flatten()
        holding[row, entries.field("at").to_numpy(zero_copy_only=False)] = entries.field("n").to_numpy(zero_copy_only=False)
        kind = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("texts", pa.int64()), ("strength", pa.float64())])
        return pa.array(find_bursts(holding, texts), pa.list_(kind))

    at = F.datediff("day", F.lit(first)).alias("at")
    counts = daily.groupBy("phrase").agg(F.sum("n").alias("all"), F.collect_list(F.struct(at, "n")).alias("days"))
    hopeful = counts.filter((F.col("all") * 2 < int(texts.sum())) & (F.col("all") * float(np.log(2)) > float(np.log(size)) - 1e-6))
    found = hopeful.select("phrase", F.explode(bursts("days")).alias("b"))
    day = lambda name: F.date_add(F.lit(first), F.col(f"b.{name}"))
    return found.select("phrase", day("first").alias("first_day"), day("last").alias("last_day"), "b.texts", "b.strength")
