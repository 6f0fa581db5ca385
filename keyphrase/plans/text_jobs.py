"""Jobs that count and score n-grams of raw text: documents by language or source, and
decade-labelled passages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.words import WORD
from keyphrase.operators import growing, tagging
from keyphrase.operators import passages as P
from keyphrase.operators.counts import drop_stop_phrases
from keyphrase.operators.foregrounds import label_blocks, top_foreground_phrases
from keyphrase.operators.ngrams import count_ngrams, ngram_occurrences
from keyphrase.operators.scoring import top_k
from keyphrase.plans.common import materialise
from keyphrase.plans.passage_jobs import all_passages
from keyphrase.plans.pipeline import StageLayout, run_pipeline
from keyphrase.session import new_scratch_dir, spread_scan
from keyphrase.sources import read_table


def _texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread_scan(read_table(spark, tables_dir, name))


def _score_text(spark: SparkSession, docs: DataFrame, period_col: str, foreground: str, label: str) -> DataFrame:
    rows = ngram_occurrences(docs, "text", period_col)
    return run_pipeline(spark, rows, StageLayout(new_scratch_dir(spark, label)), foreground=foreground).scores


def count_ngrams_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word and adjacent word pair of the documents, per language."""
    return count_ngrams(_texts(spark, tables_dir, "documents"), "text", "lang")


def count_ngrams_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word and adjacent word pair of the passages, per decade."""
    return count_ngrams(_texts(spark, tables_dir, "passages"), "text", "decade")


def find_phrases_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigrams typical of English documents against the documents in all other languages."""
    return _score_text(spark, _texts(spark, tables_dir, "documents"), "lang", "en", "documents_en")


def top_english_phrases(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 phrases that best set the English documents apart from the rest."""
    return top_k(find_phrases_from_documents(spark, tables_dir), k)


def find_decade_phrases_from_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigrams typical of the 1960s passages against all other decades."""
    return _score_text(spark, _texts(spark, tables_dir, "passages"), "decade", "1960", "passages_1960")


def find_phrases_by_source(spark: SparkSession, tables_dir: str, source: str = "src0") -> DataFrame:
    """Bigrams typical of documents from one source against documents from all others."""
    return _score_text(spark, _texts(spark, tables_dir, "documents"), "source", source, "documents_source")


def top_phrases_per_language(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most characteristic phrases of each language, each against all the others."""
    docs = read_table(spark, tables_dir, "documents")
    worded = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(WORD))
    # a label that nothing carries gives an empty table its columns
    blocks = label_blocks(sorted(r.lang for r in worded.select("lang").distinct().collect()) or [""])
    rows = ngram_occurrences(spread_scan(docs), "text", "lang")
    if len(blocks) > 1:  # the texts are cut into words once, not once a block
        rows = materialise(count_ngrams(spread_scan(docs), "text", "lang"), "language_counts")
    return reduce(DataFrame.unionByName, [top_foreground_phrases(rows, block, k) for block in blocks])


def duplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages whose text repeats under other ids, with the decades the copies carry."""
    return P.duplicate_passages(read_table(spark, tables_dir, "passages"))


def find_phrases_unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1960 key phrases of the passages, each repeated text counted once (least id)."""
    unique = P.first_copies(read_table(spark, tables_dir, "passages"))
    return _score_text(spark, unique, "decade", "1960", "unique_passages")


def tag_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best key phrases in every passage, scored for the passage's own decade."""
    passages = _texts(spark, tables_dir, "passages").withColumnRenamed("decade", "period")
    counts = materialise(drop_stop_phrases(count_ngrams(passages)), "passage_counts")
    scores = tagging.score_used_phrases(counts)
    return tagging.tag_texts(passages, scores, "passage_id")


def grow_phrases_iteratively(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of three and more words in all passages, grown from pairs that belong together."""
    passages = all_passages(spark, tables_dir)
    return growing.grow_phrases(passages.select(F.struct("collection", "passage_id").alias("passage"), "text"), "passage")
