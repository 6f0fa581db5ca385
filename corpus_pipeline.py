"""Prepare the ``documents`` table for language-model training.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. It is written as Parquet and
read again before the next stage, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.llm import bpe, exact_dedup, jobs, quality, simhash
from keyphrase.llm.storage import saved


READ = ("doc_id", "lang", "source", "text")


def apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` to the columns that operators read; all others travel in one struct.

    An operator's own columns can then not clash with those of the table.
    """
    rest = F.struct("doc_id", *(c for c in docs.columns if c not in READ)).alias("_rest")
    done = work(docs.select(*READ, rest))
    return done.select(*(F.col(c) if c in READ else F.col("_rest")[c].alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return apart(docs, lambda rows: quality.judge(saved(quality.measure(rows), "quality")).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents that differ in white space at most."""
    return apart(docs, exact_dedup.drop_exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return apart(docs, lambda rows: simhash.drop_near_copies(rows, width=3, radius=2))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return apart(docs, lambda rows: jobs.mixed(rows).withColumn("copy", F.explode(F.expr("array_repeat(0, int(copies))"))))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into token ids; ``decodes_back`` says that the ids give the text again."""
    coded = bpe.encode_documents(docs.select(*READ), jobs.tokenizer_file(jobs.RANKS))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", same.alias("decodes_back"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the last one's table."""
    docs = jobs.documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
