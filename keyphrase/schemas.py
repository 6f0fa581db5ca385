"""Declared schemas of the input tables and of the stage tables.

Inputs are always read with these schemas, never with an inferred one.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COUNT_LINES = _struct(
    ("shard", StringType()), ("line_no", LongType()), ("written_at", TimestampType()), ("line", StringType())
)
FEATURE_LINES = _struct(
    ("run_id", LongType()), ("shard", StringType()), ("line_no", LongType()), ("line", StringType())
)
TOTAL_LINES = _struct(("run_id", LongType()), ("line_no", IntegerType()), ("line", StringType()))
PASSAGES = _struct(
    ("passage_id", LongType()),
    ("decade", StringType()),
    ("source", StringType()),
    ("published_on", TimestampType()),
    ("received_at", TimestampType()),
    ("text", StringType()),
)
SERIAL_PASSAGES = _struct(("passage_id", LongType()), ("decade", StringType()), ("text", StringType()))
DOCUMENTS = _struct(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)
STOP_TERMS = _struct(("list_name", StringType()), ("term", StringType()))
PHRASE_JUDGMENTS = _struct(
    ("judgment_id", LongType()),
    ("phrase", StringType()),
    ("foreground", StringType()),
    ("judge", StringType()),
    ("verdict", IntegerType()),
    ("judged_at", TimestampType()),
)

INPUT_TABLES = {
    "unigram_lines": COUNT_LINES,
    "bigram_lines": COUNT_LINES,
    "feature_lines": FEATURE_LINES,
    "total_lines": TOTAL_LINES,
    "passages": PASSAGES,
    "serial_passages": SERIAL_PASSAGES,
    "documents": DOCUMENTS,
    "stop_terms": STOP_TERMS,
    "phrase_judgments": PHRASE_JUDGMENTS,
}

NGRAM_COUNTS = _struct(("phrase", StringType()), ("period", StringType()), ("n", LongType()))
PHRASE_COUNTS = _struct(
    ("phrase", StringType()), ("is_bigram", BooleanType()), ("bg_count", LongType()), ("fg_count", LongType())
)
CORPUS_STATS_COLUMNS = (
    "total_bg_bigrams",
    "total_fg_bigrams",
    "total_fg_unigrams",
    "unique_bg_bigrams",
    "unique_fg_bigrams",
    "unique_fg_unigrams",
)
CORPUS_STATS = _struct(*[(name, LongType()) for name in CORPUS_STATS_COLUMNS])
WORD_COUNTS = _struct(
    ("phrase", StringType()),
    ("pos", IntegerType()),
    ("word", StringType()),
    ("bg_count", LongType()),
    ("fg_count", LongType()),
)
FEATURE_COLUMNS = ("bg_x", "fg_x", "bg_xy", "fg_xy", "bg_y", "fg_y")
BIGRAM_FEATURES = _struct(("phrase", StringType()), *[(name, LongType()) for name in FEATURE_COLUMNS])
PHRASE_SCORES = _struct(
    ("phrase", StringType()),
    ("score", DoubleType()),
    ("phraseness", DoubleType()),
    ("informativeness", DoubleType()),
)

STAGE_SCHEMAS = {
    "phrase_counts": PHRASE_COUNTS,
    "corpus_stats": CORPUS_STATS,
    "word_counts": WORD_COUNTS,
    "bigram_features": BIGRAM_FEATURES,
    "phrase_scores": PHRASE_SCORES,
}
