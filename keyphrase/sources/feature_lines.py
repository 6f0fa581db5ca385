"""Saved bigram feature lines: ``x y TAB Bx=a,Cx=b Bxy=c,Cxy=d By=e,Cy=f``.

A line is valid only when its second tab field matches that pattern exactly, single spaces
between the groups and each value 1 to 19 ASCII digits within 2^63 - 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyphrase.functions.lines import field, is_count_text, tab_fields

FEATURE_NAMES = ("bx", "cx", "bxy", "cxy", "by", "cy")
_NUM = "([0-9]{1,19})"
FEATURE_PATTERN = rf"\ABx={_NUM},Cx={_NUM} Bxy={_NUM},Cxy={_NUM} By={_NUM},Cy={_NUM}\z"


def tag_feature_lines(lines: DataFrame) -> DataFrame:
    """Add ``phrase``, the six counts (NULL unless valid) and ``is_valid`` to every line."""
    fields = tab_fields("line")
    attrs = F.coalesce(field(fields, 1), F.lit(""))
    groups = [F.regexp_extract(attrs, FEATURE_PATTERN, i + 1) for i in range(len(FEATURE_NAMES))]
    shape_ok = attrs.rlike(FEATURE_PATTERN)
    valid = shape_ok
    for g in groups:
        valid = valid & is_count_text(g)
    out = lines.select(
        "*",
        field(fields, 0).alias("phrase"),
        *[g.alias(f"_{name}") for name, g in zip(FEATURE_NAMES, groups)],
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )
    return out.select(
        *lines.columns, "phrase",
        *[F.when(F.col("is_valid"), F.col(f"_{name}").try_cast("bigint")).alias(name) for name in FEATURE_NAMES],
        "is_valid",
    )


def validate_feature_lines(lines: DataFrame) -> DataFrame:
    """One row per line: where it came from, phrase, the six counts and ``is_valid``."""
    return tag_feature_lines(lines).select("run_id", "shard", "line_no", "phrase", *FEATURE_NAMES, "is_valid")


def first_valid_features(tagged: DataFrame) -> DataFrame:
    """One row per (run_id, phrase): the valid line that comes first in byte order.

    A phrase without a valid line keeps one row with NULL counts.
    """
    kept = F.min(F.struct((~F.col("is_valid")).alias("invalid"), "line", *FEATURE_NAMES)).alias("_kept")
    return tagged.groupBy("run_id", "phrase").agg(kept).select(
        "run_id", "phrase", *[F.col(f"_kept.{name}").alias(name) for name in FEATURE_NAMES], (~F.col("_kept.invalid")).alias("is_valid")
    )


def dedupe_saved_features(features: DataFrame) -> DataFrame:
    """One row per (run_id, phrase), keeping one whole row's values together.

    The kept row is the greatest by (is_valid, counts), so the choice is deterministic and
    never mixes values from different rows. Partial aggregation keeps one row per key per
    task before the shuffle, so a repeated key costs no more than a single one.
    """
    kept = F.max(F.struct("is_valid", *FEATURE_NAMES)).alias("_kept")
    return features.groupBy("run_id", "phrase").agg(kept).select(
        "run_id", "phrase", *[F.col(f"_kept.{name}").alias(name) for name in FEATURE_NAMES], F.col("_kept.is_valid").alias("is_valid")
    )
