"""Streaming and incremental jobs against their batch equivalents."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyphrase.operators.counts import drop_stop_phrases, phrase_counts
from keyphrase.operators.ngrams import count_ngrams
from keyphrase.plans import upsert
from keyphrase.plans.common import parsed_rows
from keyphrase.plans.pipeline import score_in_memory
from keyphrase.sources import read_table
from keyphrase.streaming import jobs as S
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

SCORES = ("score", "phraseness", "informativeness")


def _first_delivery_rows(spark, tables):
    rows = parsed_rows(spark, tables)
    return rows.groupBy("source", "shard", "line_no").agg(F.min_by(F.struct("phrase", "period", "n"), "written_at").alias("r")).select("r.*")


@pytest.fixture(scope="module")
def split_tables():
    """The sf0.001 count tables, with the bigram lines split over two files for a restart."""
    src = sf_dir("sf0.001")
    first, second = tempfile.mkdtemp(prefix="kp-stream-a-"), tempfile.mkdtemp(prefix="kp-stream-b-")
    uni = pq.read_table(os.path.join(src, "unigram_lines.parquet"))
    big = pq.read_table(os.path.join(src, "bigram_lines.parquet"))
    half = big.num_rows // 2
    for d in (first, second):
        pq.write_table(uni, os.path.join(d, "unigram_lines.parquet"))
        pq.write_table(big.slice(0, half), os.path.join(d, "bigram_lines.parquet"))
    pq.write_table(big.slice(half), os.path.join(second, "bigram_lines-2.parquet"))
    pq.write_table(pq.read_table(os.path.join(src, "passages.parquet")), os.path.join(second, "passages.parquet"))
    return first, second


def test_stream_counts_equal_first_delivery_batch(spark, split_tables):
    _, full = split_tables
    got = S.stream_phrase_counts(spark, full)
    want = phrase_counts(drop_stop_phrases(_first_delivery_rows(spark, sf_dir("sf0.001"))))
    assert_same_rows(got, want.toPandas())


def test_stream_restart_gives_same_result(spark, tmp_dir):
    src = sf_dir("sf0.001")
    live = os.path.join(tmp_dir, "live")
    os.makedirs(live)
    big = pq.read_table(os.path.join(src, "bigram_lines.parquet"))
    half = big.num_rows // 2
    pq.write_table(pq.read_table(os.path.join(src, "unigram_lines.parquet")), os.path.join(live, "unigram_lines.parquet"))
    pq.write_table(big.slice(0, half), os.path.join(live, "bigram_lines.parquet"))
    state = os.path.join(tmp_dir, "state")
    S.run_phrase_count_stream(spark, live, state)
    # the second file arrives after the stop; the restarted stream picks it up
    pq.write_table(big.slice(half), os.path.join(live, "bigram_lines-2.parquet"))
    resumed = S.stream_rescore_phrases(spark, live, state)
    want = score_in_memory(_first_delivery_rows(spark, sf_dir("sf0.001")))
    assert_same_rows(resumed, want.toPandas(), SCORES)


def test_stream_passages_equal_batch(spark, split_tables):
    _, full = split_tables
    got = S.stream_passage_ngram_counts(spark, full)
    want = count_ngrams(read_table(spark, full, "passages"), "text", "decade")
    assert_same_rows(got, want.toPandas())


def test_upsert_equals_full_recount_and_is_idempotent(spark, tmp_dir):
    tables = sf_dir("sf0.01")
    table = os.path.join(tmp_dir, "counts")
    got = upsert.upsert_phrase_counts(spark, tables, table=table)
    want = phrase_counts(drop_stop_phrases(parsed_rows(spark, tables)))
    assert_same_rows(got, want.toPandas())
    version = upsert.current_version(spark, table)
    upsert.merge_counts(parsed_rows(spark, tables), table)
    assert upsert.current_version(spark, table) == version


DELIVERIES = [
    # line number, day of writing, line; made up for the test
    (1, 5, "big race\t1960\t5"), (1, 3, "big race\t1960\t7"), (1, 9, "big race\t1960\t9"),
    (2, 2, "big race\t1950\t1"), (2, 4, "broken"), (3, 6, "big race\t1960\tabc"), (3, 1, "new race\t1960\t2"),
    (4, 8, "old race\t1960\t4"), (4, 2, "old race"), (5, 3, "the race\t1960\t4"), (6, 1, "bad"), (6, 1, "bad"),
]


@pytest.mark.parametrize("order", ["as listed", "reversed", "in one batch"])
def test_streams_count_the_delivery_written_first(spark, tmp_dir, order, monkeypatch):
    monkeypatch.setattr("keyphrase.streaming.tables.MERGE_AFTER", 2)
    rows = [("part-0", n, datetime.datetime(2024, 2, day), line) for n, day, line in DELIVERIES]
    batches = [rows] if order == "in one batch" else [[r] for r in (rows if order == "as listed" else rows[::-1])]
    schema = "shard string, line_no bigint, written_at timestamp, line string"
    spark.createDataFrame([("part-0", 1, datetime.datetime(2024, 2, 1), "race\t1960\t3")], schema).write.parquet(f"{tmp_dir}/unigram_lines.parquet")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{tmp_dir}/bigram_lines-{i}.parquet")
        if i % 4 == 3 or i == len(batches) - 1:  # the streams stop and start again in between
            counts = {tuple(r) for r in S.stream_phrase_counts(spark, tmp_dir, f"{tmp_dir}/counts").collect()}
            bad = {(r.line_no, r.written_at.day, r.line) for r in S.stream_quarantine_lines(spark, tmp_dir, f"{tmp_dir}/bad").collect()}
    assert counts == {("big race", True, 1, 7), ("new race", True, 0, 2), ("race", False, 0, 3)}
    assert bad == {(4, 2, "old race"), (6, 1, "bad")}
