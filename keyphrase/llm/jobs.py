"""Jobs over the ``documents`` table: functions of (spark, tables_dir) that return a DataFrame.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names,
unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.llm import (
    bpe, exact_dedup, fill_in_middle, language_model, mixing, passage_dedup, personal_data, quality, sentence_pieces, simhash, token_counts, toxicity,
)
from keyphrase.llm.storage import saved

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def sha256_text(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again; return its token count and digests of both."""
    coded = bpe.encode_documents(documents(spark, tables_dir).select("doc_id", "text"), tokenizer_file(RANKS, tokenizers))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256_text(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1,024 tokens."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return token_counts.count_document_tokens(docs, tokenizer_file(TOKENIZER, tokenizers)).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def mixed(docs: DataFrame) -> DataFrame:
    """Mix sources by the weights 3, 1, 2, to one and a half times all words, none over twice its own."""
    return mixing.mix_sources(docs, F.array("source"), mixing.weighted_targets(SOURCE_WEIGHTS, share=1.5, most=2))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mix = mixed(documents(spark, tables_dir).select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    docs = documents(spark, tables_dir).select("doc_id", "lang", "source", "text")
    measured = saved(quality.measure(docs).drop("text"), "quality")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier documents, some words changed or not."""
    return passage_dedup.shared_passages(documents(spark, tables_dir).select("doc_id", "text"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_groups(documents(spark, tables_dir).select("doc_id", "text"), width=3, radius=2)
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hexed.alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain forms, and all spans."""
    found = personal_data.find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, sha256_text(listed(base)).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def group_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, where copies differ in white space at most."""
    return exact_dedup.exact_groups(documents(spark, tables_dir).select("doc_id", "text"))


def fold(key: str, folds: int) -> Column:
    """A fixed split of documents by the CRC-32 of their key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model that six sevenths of them train."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = language_model.learn_language_model(docs.where(fold("doc_id", 7) != 2).select("text"))
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of all documents rearranged to learn their middle; digests of the result and of the text rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    return fill_in_middle.restore_documents(moved).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        sha256_text(F.col("rearranged")).alias("output_sha256"), sha256_text(F.col("restored")).alias("restored_sha256"),
    )


def encode_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into sentence pieces and decode it again; its piece count and digests of both."""
    path = tokenizer_file(PIECES, tokenizers)
    coded = sentence_pieces.encode_documents(documents(spark, tables_dir).select("doc_id", "text"), path).drop("text")
    return sentence_pieces.decode_documents(coded, path).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        sha256_text(F.array_join(F.col("piece_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256_text(F.col("decoded")).alias("decoded_sha256"),
    )
