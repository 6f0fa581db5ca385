"""Jobs over the raw count tables: parsing, quarantine, counts, totals and word lookups.

Each function takes ``(spark, tables_dir)``, reads ``unigram_lines`` and ``bigram_lines`` from
``tables_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.words import pieces
from keyphrase.operators import counts as C
from keyphrase.operators import features as FT
from keyphrase.operators.pair_model import pair_model
from keyphrase.operators.scoring import attach_corpus_stats, corpus_stats_values, with_log_probs
from keyphrase.plans.common import count_lines, materialise, parsed_rows
from keyphrase.operators.spellings import match_spellings
from keyphrase.schemas import CORPUS_STATS_COLUMNS
from keyphrase.sources import count_lines as CL


def parse_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed phrase, period and count of every valid line of both count tables.

    Malformed lines are set aside in a quarantine table of the run.
    """
    malformed_count_lines(spark, tables_dir)
    return parsed_rows(spark, tables_dir)


def malformed_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that cannot be parsed, written to their own quarantine table."""
    quarantine = CL.malformed_count_lines(count_lines(spark, tables_dir))
    return materialise(quarantine, "quarantine")


def classify_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed row with its kind, foreground side and stop-word flag."""
    return C.classify_count_rows(parsed_rows(spark, tables_dir))


def drop_stop_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows whose phrase holds no default stop word."""
    return C.drop_stop_phrases(parsed_rows(spark, tables_dir))


def saved_phrase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-filtered per-phrase counts, saved as a stage table and read back."""
    counts = C.phrase_counts(C.drop_stop_phrases(parsed_rows(spark, tables_dir)))
    return materialise(counts, "phrase_counts", "phrase_counts")


def phrase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreground (1960) and background sums per distinct phrase after the stop filter."""
    return saved_phrase_counts(spark, tables_dir)


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six corpus totals, saved as a one-row stage table."""
    stats = C.corpus_stats(saved_phrase_counts(spark, tables_dir)).coalesce(1)
    return materialise(stats, "corpus_stats", "corpus_stats")


def word_bigram_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word with the distinct stop-filtered bigrams it occurs in."""
    return FT.word_bigram_index(saved_phrase_counts(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram counts of both words of every bigram, saved as a stage table."""
    return materialise(FT.word_counts(saved_phrase_counts(spark, tables_dir)), "word_counts", "word_counts")


def bigram_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six scoring inputs of every bigram, saved as a stage table."""
    return materialise(FT.bigram_features(saved_phrase_counts(spark, tables_dir)), "bigram_features", "bigram_features")


def phrase_log_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed foreground, independence and background log probabilities per bigram."""
    counts = saved_phrase_counts(spark, tables_dir)
    totals = corpus_stats_values(C.corpus_stats(counts))
    features = FT.bigram_features(counts)
    out = with_log_probs(attach_corpus_stats(features, totals))
    return out.select("phrase", *CORPUS_STATS_COLUMNS, "log_p_fg", "log_p_indep", "log_p_bg")


def check_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file version: lines, malformed lines and the first malformed line number."""
    tagged = CL.tag_count_lines(count_lines(spark, tables_dir))
    bad = F.col("reason").isNotNull()
    return tagged.groupBy("source", "shard", "written_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).cast("bigint").alias("malformed"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_malformed_line"),
    )


def compact_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per (phrase, period) with summed counts, written as a table."""
    return materialise(C.compact_counts(parsed_rows(spark, tables_dir)), "compact_counts")


def repeated_line_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines delivered more than once, as exact copies or in re-sent files."""
    lines = count_lines(spark, tables_dir)
    grouped = lines.groupBy("source", "shard", "line_no").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("written_at").alias("versions"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        F.max_by("line", "written_at").alias("line"),
    )
    return grouped.filter(F.col("deliveries") > 1)


def kind_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows whose phrase shape does not fit the file they came from."""
    rows = parsed_rows(spark, tables_dir)
    p = pieces("phrase")
    has_space = F.col("phrase").contains(" ")
    issue = (
        F.when((F.col("phrase") == "") | F.exists(p, lambda w: w == ""), F.lit("empty_word"))
        .when(F.size(p) >= 3, F.lit("extra_words"))
        .when((F.col("source") == "bigram_lines") & ~has_space, F.lit("no_space"))
        .when((F.col("source") == "unigram_lines") & has_space, F.lit("space_in_unigram"))
    )
    out = rows.select("source", "shard", "line_no", "written_at", "phrase", issue.alias("issue"))
    return out.filter(F.col("issue").isNotNull())


def counts_past_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases whose summed count passes 2^31 - 1, where 32-bit totals would wrap."""
    limit = 2147483647
    counts = C.phrase_counts(C.drop_stop_phrases(parsed_rows(spark, tables_dir)))
    return counts.filter((F.col("bg_count") > limit) | (F.col("fg_count") > limit))


def decade_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: rows, unigram and bigram tokens and distinct phrases of each kind.

    Two-level aggregation: first per (period, phrase), combined map-side, then per period,
    which avoids the row expansion of two distinct counts in one aggregate.
    """
    rows = parsed_rows(spark, tables_dir)
    per_phrase = rows.groupBy("period", "phrase").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").alias("tokens")
    ).withColumn("is_bigram", F.col("phrase").contains(" "))
    big = F.col("is_bigram")
    return per_phrase.groupBy("period").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~big, F.col("tokens"))), F.lit(0)).cast("bigint").alias("unigram_tokens"),
        F.coalesce(F.sum(F.when(big, F.col("tokens"))), F.lit(0)).cast("bigint").alias("bigram_tokens"),
        F.count_if(~big).cast("bigint").alias("distinct_unigrams"),
        F.count_if(big).cast("bigint").alias("distinct_bigrams"),
    )


def stop_filter_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, the rows and tokens the default stop filter drops and keeps."""
    rows = C.classify_count_rows(parsed_rows(spark, tables_dir))
    stop = F.col("has_stop")
    return rows.groupBy("period").agg(
        F.count_if(stop).cast("bigint").alias("dropped_rows"),
        F.coalesce(F.sum(F.when(stop, F.col("n"))), F.lit(0)).cast("bigint").alias("dropped_tokens"),
        F.count_if(~stop).cast("bigint").alias("kept_rows"),
        F.coalesce(F.sum(F.when(~stop, F.col("n"))), F.lit(0)).cast("bigint").alias("kept_tokens"),
    )


def hot_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The words in the most distinct bigrams, the hot keys of the word lookups."""
    from pyspark.sql import Window

    counts = saved_phrase_counts(spark, tables_dir)
    per_word = (
        FT.split_bigrams(FT.bigram_rows(counts))
        .select(F.explode(F.array_distinct(F.array("x", "y"))).alias("word"), (F.col("bg_count") + F.col("fg_count")).alias("tokens"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("bigrams"), F.sum("tokens").cast("bigint").alias("tokens"))
    )
    order = [F.col("bigrams").desc(), F.col("tokens").desc(), F.col("word").asc()]
    best = per_word.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "bigrams", "tokens")


def bigram_words_without_unigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of scored bigrams that have no unigram row, so their counts default to 0."""
    counts = saved_phrase_counts(spark, tables_dir)
    index = FT.word_bigram_index(counts)
    unigrams = FT.unigram_rows(counts).select(F.col("phrase").alias("word"))
    per_word = index.groupBy("word").agg(F.count(F.lit(1)).alias("bigrams"))
    return per_word.join(unigrams, "word", "left_anti")


def unigrams_outside_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigrams that occur in no bigram and so only affect the corpus totals."""
    counts = saved_phrase_counts(spark, tables_dir)
    words = FT.word_bigram_index(counts).select(F.col("word").alias("phrase")).distinct()
    return FT.unigram_rows(counts).join(words, "phrase", "left_anti").select("phrase", "bg_count", "fg_count")


def derive_stop_list(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The k most frequent single words over all periods, marked against the default list."""
    from pyspark.sql import Window

    from keyphrase.functions.words import DEFAULT_STOP_WORDS

    rows = parsed_rows(spark, tables_dir).filter((F.col("phrase") != "") & ~F.col("phrase").contains(" "))
    totals = rows.groupBy("phrase").agg(F.sum("n").cast("bigint").alias("n"))
    order = [F.col("n").desc(), F.col("phrase").asc()]
    best = totals.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "phrase", "n", F.col("phrase").isin(list(DEFAULT_STOP_WORDS)).alias("in_default"),
    )


def files_out_of_name_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count files written after files with byte-greater names (missed by name-tracking loads)."""
    from keyphrase.operators.ordering import dominated_counts

    files = count_lines(spark, tables_dir).groupBy("source", "shard").agg(F.min("written_at").alias("first_written_at"))
    ahead = dominated_counts(files, group="source", key="shard", value="first_written_at", out="ahead")
    return ahead.filter(F.col("ahead") > 0).select("source", "shard", "first_written_at", "ahead")


def build_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed probabilities of all words and word pairs of the count files, stop words kept."""
    return pair_model(parsed_rows(spark, tables_dir))


def match_phrase_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigrams of the count files that have a more frequent spelling, with both counts."""
    bigrams = saved_phrase_counts(spark, tables_dir).filter("is_bigram")
    return match_spellings(bigrams.select("phrase", (F.col("bg_count") + F.col("fg_count")).alias("n")))
