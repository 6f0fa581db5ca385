"""Streaming jobs. Each runs its stream over everything available, then returns the table it
keeps. Run again with the same ``state_dir``, a job resumes where it stopped: committed
batches are not read again, and a batch that was cut off is replayed into its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.words import DEFAULT_STOP_WORDS, has_stop_word, text_bigrams
from keyphrase.operators.bursts import phrase_bursts
from keyphrase.operators.counts import DEFAULT_FOREGROUND, corpus_stats, side_sums
from keyphrase.operators.features import bigram_features
from keyphrase.operators.ngrams import ngram_occurrences
from keyphrase.operators.scoring import corpus_stats_values, score_features, top_k_per_group
from keyphrase.session import new_scratch_dir
from keyphrase.sources import stages
from keyphrase.sources.count_lines import tag_count_lines
from keyphrase.streaming.sources import count_line_stream, table_stream
from keyphrase.streaming.tables import batch_writer, current_rows, run_to_end, summed_rows, use_rocksdb_state

LINE_KEY = ["source", "shard", "line_no"]


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Per updated line its first delivery, the one written earliest, ``now`` and ``before`` this batch.

    Files arrive in any order, so a delivery that counted may later prove not to be the first. The
    state keeps the different deliveries of each line, marked with the time of the batch that brought
    them; Spark logs that time, so a replayed batch sees the same. Copies with the same time of
    writing add nothing.
    """
    marked = lines.withColumn("batch_at", F.current_timestamp())
    seen = marked.groupBy(*LINE_KEY).agg(F.collect_set(F.struct("written_at", "line", "batch_at")).alias("seen"))
    earliest = lambda found: F.array_min(F.transform(found, lambda d: F.struct(d["written_at"], d["line"])))
    return seen.withColumn("batch_now", F.current_timestamp()).select(
        *LINE_KEY, earliest(F.col("seen")).alias("now"), earliest(F.filter("seen", lambda d: d["batch_at"] != F.col("batch_now"))).alias("before")
    )


def _count_changes(updates: DataFrame, foreground: str) -> DataFrame:
    """What changed first deliveries add to the counts of each phrase, and take away again."""
    changed = updates.filter(~F.col("now").eqNullSafe(F.col("before")))
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("now.line")), F.struct(F.lit(-1).alias("sign"), F.col("before.line")))
    lines = changed.select(F.explode(both).alias("d")).select("d.*").filter("line is not null")
    kept = tag_count_lines(lines).filter(F.col("reason").isNull() & ~has_stop_word("phrase", DEFAULT_STOP_WORDS))
    signed = kept.withColumn("n", F.col("n") * F.col("sign"))
    return signed.groupBy("phrase").agg(*side_sums(foreground), F.sum("sign").alias("lines"))


def run_phrase_count_stream(spark: SparkSession, tables_dir: str, state_dir: str, foreground: str = DEFAULT_FOREGROUND) -> DataFrame:
    """Bring the phrase counts kept below ``state_dir`` up to date with all count files there are."""
    use_rocksdb_state(spark)
    changes = f"{state_dir}/phrase_changes"
    write = batch_writer(changes)
    updates = first_deliveries(count_line_stream(spark, tables_dir)).writeStream.outputMode("update")
    run_to_end(updates.foreachBatch(lambda batch, number: write(_count_changes(batch, foreground), number)), f"{state_dir}/_checkpoint")
    counts = summed_rows(spark, changes, ["phrase"]).filter("lines > 0")
    return counts.select("phrase", F.col("phrase").contains(" ").alias("is_bigram"), "bg_count", "fg_count")


def stream_phrase_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Phrase counts kept up to date while count files arrive, each line counted once."""
    return run_phrase_count_stream(spark, tables_dir, state_dir or new_scratch_dir(spark, "stream_counts"))


def stream_corpus_stats(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The six corpus totals kept up to date while count files arrive."""
    state_dir = state_dir or new_scratch_dir(spark, "stream_stats")
    stats = corpus_stats(run_phrase_count_stream(spark, tables_dir, state_dir)).coalesce(1)
    return stages.save_and_load(stats, f"{state_dir}/corpus_stats", "corpus_stats")


def stream_rescore_phrases(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The 1960 key-phrase scores of every bigram, kept up to date as count files arrive.

    Every score depends on the corpus totals, so all change together: they are computed once a
    run, after the counts have taken in every new file.
    """
    state_dir = state_dir or new_scratch_dir(spark, "stream_scores")
    counts = stages.save_and_load(run_phrase_count_stream(spark, tables_dir, state_dir), f"{state_dir}/current_counts", "phrase_counts")
    scores = score_features(bigram_features(counts), corpus_stats_values(corpus_stats(counts)))
    return stages.save_and_load(scores, f"{state_dir}/phrase_scores", "phrase_scores")


def stream_quarantine_lines(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Malformed count lines set aside as files arrive, once per line, with the reason.

    The first delivery decides. A line that was delivered before is written again, valid or not, so
    that an earlier valid delivery takes a quarantined line out of the table.
    """
    use_rocksdb_state(spark)
    state_dir = state_dir or new_scratch_dir(spark, "stream_quarantine")
    first = count_line_stream(spark, tables_dir).groupBy(*LINE_KEY).agg(
        F.min(F.struct("written_at", "line")).alias("_first"), F.count(F.lit(1)).alias("_deliveries")
    )
    tagged = tag_count_lines(first.select(*LINE_KEY, "_first.written_at", "_first.line", "_deliveries"))
    first = tagged.filter("reason is not null or _deliveries > 1").select(*LINE_KEY, "written_at", "line", "reason")
    table = f"{state_dir}/quarantine"
    run_to_end(first.writeStream.outputMode("update").foreachBatch(batch_writer(table)), f"{state_dir}/_checkpoint")
    return current_rows(spark, table, LINE_KEY).filter("reason is not null")


def stream_hourly_line_arrivals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lines, malformed lines and tokens per source and UTC hour of file write time.

    No watermark: a late file still updates the hour of its own ``written_at``. The state
    holds one row per (source, hour), bounded by the time span, not by the data.
    """
    state_dir = state_dir or new_scratch_dir(spark, "stream_hourly")
    tagged = tag_count_lines(count_line_stream(spark, tables_dir))
    bad = F.col("reason").isNotNull()
    hourly = tagged.groupBy("source", F.window("written_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).cast("bigint").alias("malformed"),
        F.coalesce(F.sum(F.when(~bad, F.col("n"))), F.lit(0)).cast("bigint").alias("tokens"),
    ).select("source", F.col("w.start").alias("window_start"), "lines", "malformed", "tokens")
    table = f"{state_dir}/hourly"
    run_to_end(hourly.writeStream.outputMode("update").foreachBatch(batch_writer(table)), f"{state_dir}/_checkpoint")
    return current_rows(spark, table, ["source", "window_start"])


def stream_passage_ngram_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Word and word-pair counts per decade, kept up to date as passages arrive.

    Each passage_id counts once, however often it is delivered.
    """
    use_rocksdb_state(spark)
    state_dir = state_dir or new_scratch_dir(spark, "stream_passages")
    passages = table_stream(spark, tables_dir, "passages").dropDuplicates(["passage_id"])
    counts = ngram_occurrences(passages, "text", "decade").groupBy("phrase", "period").agg(F.count(F.lit(1)).alias("n"))
    table = f"{state_dir}/ngram_counts"
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(batch_writer(table)), f"{state_dir}/_checkpoint")
    return current_rows(spark, table, ["phrase", "period"])


def stream_daily_passage_bigrams(spark: SparkSession, tables_dir: str, state_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ten most frequent bigrams of the passages received each UTC day.

    Counts per (day, bigram) are kept by the stream; a late passage updates its own day.
    The per-day top ten is read from that table.
    """
    use_rocksdb_state(spark)
    state_dir = state_dir or new_scratch_dir(spark, "stream_daily")
    passages = table_stream(spark, tables_dir, "passages").filter(F.col("text").isNotNull())
    pairs = passages.select(F.window("received_at", "1 day").start.alias("window_start"), F.explode(text_bigrams("text")).alias("phrase"))
    pairs = pairs.filter(~has_stop_word("phrase", DEFAULT_STOP_WORDS))
    daily = pairs.groupBy("window_start", "phrase").agg(F.count(F.lit(1)).alias("n"))
    table = f"{state_dir}/daily_bigrams"
    run_to_end(daily.writeStream.outputMode("update").foreachBatch(batch_writer(table)), f"{state_dir}/_checkpoint")
    counts = current_rows(spark, table, ["window_start", "phrase"])
    return top_k_per_group(counts, "window_start", k, by="n").select("window_start", "rank", "phrase", "n")


def stream_phrase_bursts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Runs of days on which unusually many of the passages received hold the same bigram.

    The stream keeps the passages of every day, all and by bigram, each passage_id once. Late passages
    update their own day, and the bursts are found anew from the days after every run.
    """
    use_rocksdb_state(spark)
    state_dir = state_dir or new_scratch_dir(spark, "stream_bursts")
    passages = table_stream(spark, tables_dir, "passages").filter("text is not null").dropDuplicates(["passage_id"])
    held = F.array_distinct(F.filter(text_bigrams("text"), lambda phrase: ~has_stop_word(phrase)))
    # the empty phrase stands for the passage itself
    rows = passages.select(F.to_date("received_at").alias("day"), F.explode(F.array_append(held, F.lit(""))).alias("phrase"))
    daily = rows.groupBy("day", "phrase").agg(F.count(F.lit(1)).alias("n"))
    table = f"{state_dir}/daily_phrases"
    run_to_end(daily.writeStream.outputMode("update").foreachBatch(batch_writer(table)), f"{state_dir}/_checkpoint")
    counts = current_rows(spark, table, ["day", "phrase"])
    totals = {r.day: r.n for r in counts.filter("phrase = ''").collect()}
    return phrase_bursts(counts.filter("phrase <> ''"), totals).withColumnRenamed("texts", "passages")
