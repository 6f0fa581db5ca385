"""Repeated passage texts.

Texts are compared byte for byte through their SHA-256 digest, so the shuffle carries a
32-byte key and the ids instead of whole texts (up to thousands of words each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = r"\A\p{IsWhite_Space}*\z"


def text_key(text: str = "text"):
    return F.sha2(F.col(text), 256)


def duplicate_passages(passages: DataFrame) -> DataFrame:
    """One row per text held by two or more passages: the kept id, the copies and their decades.

    NULL, empty and white-space-only texts are left out.
    """
    usable = passages.filter(F.col("text").isNotNull() & ~F.col("text").rlike(BLANK))
    groups = usable.select("passage_id", "decade", text_key().alias("key")).groupBy("key").agg(
        F.min("passage_id").alias("keep_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("passage_id")).alias("all_ids"),
        F.array_sort(F.collect_set("decade")).alias("decades"),
    )
    repeated = groups.filter(F.col("copies") >= 2)
    return repeated.select(
        "keep_id", "copies", F.slice("all_ids", 2, F.col("copies") - 1).alias("ids"), "decades"
    )


def first_copies(passages: DataFrame) -> DataFrame:
    """The passages whose text no passage with a smaller id holds (NULL texts left out)."""
    present = passages.filter(F.col("text").isNotNull())
    keep = present.select("passage_id", text_key().alias("key")).groupBy("key").agg(F.min("passage_id").alias("passage_id"))
    return present.join(keep.select("passage_id"), "passage_id", "left_semi")
