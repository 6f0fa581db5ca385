"""Raw count lines: ``phrase TAB period TAB count``, one table per file kind.

A line is valid when it has at least three tab-separated fields and the third is 1 to 19
ASCII digits within 2^63 - 1. Further fields are ignored. Phrase and period are kept byte for
byte. Every line is either parsed or quarantined with a reason, never both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.lines import field, is_count_text, tab_fields
from keyphrase.sources import read_table

COUNT_SOURCES = ("unigram_lines", "bigram_lines")
LINE_KEY = ("source", "shard", "line_no", "written_at")

TOO_FEW_FIELDS = "too_few_fields"
BAD_COUNT = "bad_count"


def read_count_lines(spark: SparkSession, tables_dir: str, sources: Sequence[str] = COUNT_SOURCES) -> DataFrame:
    """Both raw count tables as one bag of lines, tagged with the table they came from."""
    frames = [
        read_table(spark, tables_dir, name).select(F.lit(name).alias("source"), "shard", "line_no", "written_at", "line")
        for name in sources
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def tag_count_lines(lines: DataFrame) -> DataFrame:
    """Add ``phrase``, ``period``, ``n`` and ``reason`` (NULL for a valid line)."""
    fields = tab_fields("line")
    count_text = field(fields, 2)
    reason = (
        F.when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .when(~is_count_text(count_text), F.lit(BAD_COUNT))
    )
    return (
        lines.withColumn("_fields", fields)
        .withColumn("reason", reason)
        .withColumn("phrase", field(F.col("_fields"), 0))
        .withColumn("period", field(F.col("_fields"), 1))
        .withColumn("n", F.when(F.col("reason").isNull(), field(F.col("_fields"), 2).try_cast("bigint")))
        .drop("_fields")
    )


def parse_count_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed rows ``source, shard, line_no, written_at, phrase, period, n`` of the valid lines.

    ``on_error='drop'`` leaves malformed lines out (see ``malformed_count_lines``);
    ``on_error='fail'`` stops the job at the first malformed line a task meets, naming it.
    The check rides along in the same scan, so strict mode costs no extra pass.
    """
    tagged = tag_count_lines(lines)
    if on_error == "fail":
        location = F.concat_ws(
            " ", F.lit("malformed count line:"), F.col("source"), F.col("shard"),
            F.concat(F.lit("line "), F.col("line_no").cast("string")), F.col("reason"),
        )
        tagged = tagged.withColumn("n", F.when(F.col("reason").isNull(), F.col("n")).otherwise(F.raise_error(location)))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    else:
        tagged = tagged.filter(F.col("reason").isNull())
    return tagged.select(*[c for c in lines.columns if c != "line"], "phrase", "period", "n")


def malformed_count_lines(lines: DataFrame) -> DataFrame:
    """The lines ``parse_count_lines`` rejects, raw text unchanged, with a reason."""
    tagged = tag_count_lines(lines).filter(F.col("reason").isNotNull())
    return tagged.select(*[c for c in lines.columns], "reason")


def ngram_counts(rows: DataFrame) -> DataFrame:
    """Project parsed rows to the ``phrase, period, n`` shape the counting operators take."""
    return rows.select("phrase", "period", "n")
