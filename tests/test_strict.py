"""Strict runs and streams over tables stored as folders. All rows are made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from keyphrase.operators.counts import drop_stop_phrases, drop_stop_phrases_by_table, phrase_counts
from keyphrase.plans.score_jobs import find_phrases_strict
from keyphrase.streaming.sources import table_stream

DAY = datetime.datetime(2024, 2, 1)


def write_lines(spark, folder, bigrams, unigrams=("big\t1960\t3",)):
    for name, lines in (("bigram_lines", bigrams), ("unigram_lines", unigrams)):
        rows = [("part-0", i, DAY, line) for i, line in enumerate(lines, start=1)]
        frame = spark.createDataFrame(rows, "shard string, line_no bigint, written_at timestamp, line string")
        frame.repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_strict_run_names_first_malformed_line_even_with_stop_word(spark, tmp_dir):
    write_lines(spark, tmp_dir, ["big race\t1960\t4", "the race\t1960\tabc", "big race\t1960\tabc"])
    with pytest.raises(ValueError, match="bigram_lines part-0 line 2 bad_count"):
        find_phrases_strict(spark, tmp_dir)


def test_stream_reads_table_stored_as_folder(spark, tmp_dir):
    write_lines(spark, tmp_dir, [f"big race\t1960\t{i}" for i in range(20)])
    stream = table_stream(spark, tmp_dir, "bigram_lines").writeStream.format("memory").queryName("folder_lines")
    query = stream.option("checkpointLocation", os.path.join(tmp_dir, "state")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_lines").agg(F.count("*")).first()[0] == 20


def test_stop_list_table_equals_listed_words(spark):
    rows = spark.createDataFrame([("the race", "1960", 4), ("big race", "1960", 2), ("race", "1950", 1)], "phrase string, period string, n long")
    terms = spark.createDataFrame([("the",), (None,), ("the",)], "term string")
    by_table = drop_stop_phrases_by_table(phrase_counts(rows), terms)
    assert sorted(by_table.collect()) == sorted(phrase_counts(drop_stop_phrases(rows, ["the"])).collect())
