"""Saved corpus totals: ``name TAB value`` lines, read by statistic name, never by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyphrase.functions.lines import is_count_text
from keyphrase.schemas import CORPUS_STATS_COLUMNS

# Statistic names in the saved files, with the column each one fills.
STAT_NAMES = {
    "totalBgBigrams": "total_bg_bigrams",
    "totalFgBigrams": "total_fg_bigrams",
    "totalFgUnigrams": "total_fg_unigrams",
    "uniqueBgBigrams": "unique_bg_bigrams",
    "uniqueFgBigrams": "unique_fg_bigrams",
    "uniqueFgUnigrams": "unique_fg_unigrams",
}


def parse_total_lines(total_lines: DataFrame, run_ids: DataFrame | None = None) -> DataFrame:
    """One typed row per run with the six totals and ``complete``.

    A statistic is NULL when no line gives it a valid value, or when valid lines disagree.
    ``run_ids`` (one column ``run_id``) adds runs that have feature lines but no totals file.
    """
    name = F.substring_index("line", "\t", 1)
    has_tab = F.col("line").contains("\t")
    value_text = F.when(has_tab, F.expr("substring(line, instr(line, '\t') + 1)"))
    valid = total_lines.select("run_id", name.alias("name"), value_text.alias("value_text")).filter(
        F.col("value_text").isNotNull() & is_count_text(F.col("value_text"))
    )
    typed = valid.select("run_id", "name", F.col("value_text").cast("bigint").alias("value"))
    aggs = []
    for stat_name, column in STAT_NAMES.items():
        v = F.when(F.col("name") == stat_name, F.col("value"))
        aggs.append(F.when(F.min(v) == F.max(v), F.min(v)).alias(column))
    per_run = typed.groupBy("run_id").agg(*aggs)
    runs = total_lines.select("run_id")
    if run_ids is not None:
        runs = runs.unionByName(run_ids.select("run_id"))
    runs = runs.distinct()
    out = runs.join(per_run, "run_id", "left")
    complete = F.lit(True)
    for column in CORPUS_STATS_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    return out.select("run_id", *CORPUS_STATS_COLUMNS, complete.alias("complete"))
