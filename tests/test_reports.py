"""Reports over counts and saved runs, against reference SQL, plain Python and made-up rows."""

import datetime
import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyphrase.operators.bootstrap import bootstrap_scores, file_weights, poisson_weights
from keyphrase.operators.ordering import dominated_counts
from keyphrase.operators.quality import learn_weights, predicted_acceptance
from keyphrase.plans import quality_jobs, saved_runs, score_jobs, sql_checks
from keyphrase.session import new_scratch_dir, remove_scratch
from keyphrase.streaming import jobs as streams
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_result
from tests.test_strict import write_lines

DAY = datetime.datetime(2024, 2, 1)


@pytest.mark.parametrize("block_rows", [70, 4_000])
def test_files_behind_later_names_match_brute_force(spark, block_rows):
    rng = random.Random(3)
    rows = [(g, f"part-{i}", DAY + datetime.timedelta(hours=rng.randrange(300))) for g, n in (("a", 1500), ("b", 40), ("c", 1)) for i in range(n)]
    rows += [("a", "part-none", None), ("b", None, DAY)]
    files = spark.createDataFrame(rows, "source string, shard string, at timestamp").repartition(5)
    got = {(r.source, r.shard): r.ahead for r in dominated_counts(files, "source", "shard", "at", "ahead", block_rows).collect()}
    whole = [r for r in rows if None not in r]
    for g, name, at in rows:
        ahead = sum(s == g and n > name and t < at for s, n, t in whole) if name and at else 0
        assert got[g, name] == ahead
    assert len(got) == len(rows)


def test_no_files(spark):
    none = spark.createDataFrame([], "source string, shard string, at timestamp")
    assert dominated_counts(none, "source", "shard", "at", "ahead").collect() == []


def test_bootstrap_weights_are_drawn_once_a_file(spark):
    counts = spark.createDataFrame([(f"p{i}", "s", i % 3 or None) for i in range(30)], "phrase string, source string, shard int")
    drawn = file_weights(counts, ("source", "shard"), 5, 17).collect()
    each = counts.select("source", "shard", poisson_weights(("source", "shard"), 5, 17).alias("w")).distinct().collect()
    assert len(drawn) == 3 and {(*r.file, *r.w) for r in drawn} == {(r.source, r.shard, 1, *r.w) for r in each}


def test_bootstrap_interval_matches_plain_python(spark):
    # made-up counts in seven files; one phrase occurs in a single file
    rng = random.Random(5)
    rows = [("s", f"f{i}", p, d, rng.randrange(1, 40)) for i in range(7) for p in ("big", "race", "big race") for d in ("1950", "1960")]
    rows += [("s", "f3", "race big", "1960", 9)]
    frame = spark.createDataFrame(rows, "source string, shard string, phrase string, period string, n long")
    got = {r.phrase: r for r in bootstrap_scores(frame, replicates=60).collect()}
    files = frame.select("source", "shard").distinct().withColumn("w", poisson_weights(["source", "shard"], 60, 17)).collect()
    weights = {f.shard: [1, *f.w] for f in files}
    draws = [w for f in files for w in f.w]
    assert abs(sum(draws) / len(draws) - 1) < 0.2 and 0.25 < draws.count(0) / len(draws) < 0.5

    def score(phrase, b):
        def count(test):
            return sum(n * weights[shard][b] for _, shard, p, d, n in rows if test(p, d))

        fg = lambda p: count(lambda q, d: q == p and d == "1960")
        words = math.log(count(lambda q, d: " " not in q and d == "1960") + 2)
        p_fg = math.log(fg(phrase) + 1) - math.log(count(lambda q, d: " " in q and d == "1960") + 2)
        p_bg = math.log(count(lambda q, d: q == phrase and d != "1960") + 1) - math.log(count(lambda q, d: " " in q and d != "1960") + 2)
        alone = math.log(fg("big") + 1) + math.log(fg("race") + 1) - 2 * words
        return math.exp(p_fg) * (2 * p_fg - alone - p_bg)

    assert set(got) == {"big race", "race big"}
    for phrase, row in got.items():
        drawn = sorted(score(phrase, b) for b in range(1, 61))
        assert tuple(row)[1:] == pytest.approx((score(phrase, 0), drawn[1], drawn[58], 60))


def rank_quality(rows, by):
    """Chance that an accepted phrase stands above a rejected one; ties count half."""
    ranks = pd.Series([r[by] for r in rows]).rank()
    good = [rank for rank, r in zip(ranks, rows) if r.label]
    return (sum(good) - len(good) * (len(good) + 1) / 2) / (len(good) * (len(rows) - len(good)))


def test_learned_quality_ranks_held_out_phrases_as_well_as_plain_score(spark):
    tables = sf_dir("sf0.1")
    judged = quality_jobs.judged_scores(spark, tables, score_jobs.scored_phrases(spark, tables)).checkpoint()
    fold, learned, plain = F.pmod(F.crc32("phrase"), F.lit(5)), [], []
    for k in range(5):
        weights = learn_weights(judged.where(fold != k))
        rows = judged.where(fold == k).withColumn("p_accept", predicted_acceptance(weights)).collect()
        learned.append(rank_quality(rows, "p_accept"))
        plain.append(rank_quality(rows, "score"))
    assert sum(learned) >= sum(plain)


def test_scores_of_saved_runs_compared(spark, tmp_dir):
    # made-up runs: the same bigram with other counts, one run without totals, one phrase in a single run
    line = "{}\tBx=1,Cx={} Bxy=2,Cxy={} By=1,Cy=3"
    features = [(1, "f", 1, line.format("big race", 4, 2)), (2, "f", 1, line.format("big race", 9, 5)), (3, "f", 1, line.format("big race", 5, 5)),
                (1, "f", 2, line.format("new york", 4, 2)), (2, "f", 2, "new york\tBx=1"), (1, "f", 3, line.format("big race", 4, 2))]
    names = ("totalBgBigrams", "totalFgBigrams", "totalFgUnigrams", "uniqueBgBigrams", "uniqueFgBigrams", "uniqueFgUnigrams")
    totals = [(run, i, f"{name}\t{20 + i}") for run in (1, 2) for i, name in enumerate(names)]
    spark.createDataFrame(features, "run_id long, shard string, line_no long, line string").write.parquet(f"{tmp_dir}/feature_lines.parquet")
    spark.createDataFrame(totals, "run_id long, line_no int, line string").write.parquet(f"{tmp_dir}/total_lines.parquet")

    def score(cx, cxy):
        fg, bg = math.log((cxy + 1) / (21 + 24)), math.log(3 / (20 + 23))
        return math.exp(fg) * (2 * fg - math.log((cx + 1) * 4 / (22 + 25) ** 2) - bg)

    (row,) = saved_runs.compare_rescored_runs(spark, tmp_dir).collect()
    assert (row.phrase, row.runs) == ("big race", 2)
    assert [row.min_score, row.max_score] == pytest.approx(sorted([score(4, 2), score(9, 5)]))
    kept = {(r.run_id, r.phrase): (r.cx, r.is_valid) for r in saved_runs.dedupe_saved_features(spark, tmp_dir).collect()}
    assert kept == {(1, "big race"): (4, True), (2, "big race"): (9, True), (3, "big race"): (5, True), (1, "new york"): (4, True), (2, "new york"): (None, False)}
    assert [tuple(r) for r in saved_runs.invalid_feature_lines(spark, tmp_dir).collect()] == [(2, "f", 2, "new york")]


def test_case_folded_phrases_equal_lower_case_input(spark, tmp_dir):
    lines = ["Big Race\t1960\t4", "big race\t1960\t2", "THE race\t1960\t8", "big race\t1950\t3"]
    write_lines(spark, os.path.join(tmp_dir, "mixed"), lines, ["BIG\t1960\t3", "race\t1960\t2"])
    write_lines(spark, os.path.join(tmp_dir, "lower"), [x.lower() for x in lines], ["big\t1960\t3", "race\t1960\t2"])
    folded = score_jobs.find_phrases_case_folded(spark, os.path.join(tmp_dir, "mixed"))
    assert sorted(folded.collect()) == sorted(score_jobs.scored_phrases(spark, os.path.join(tmp_dir, "lower")).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_phrase_histories(spark, scale):
    tables = sf_dir(scale)
    kept = duckdb_result(tables, sql_checks.DROP_STOP_PHRASES_SQL)
    used = kept.groupby(["phrase", "period"]).n.sum()
    tokens = kept[kept.phrase.str.contains(" ")].groupby("period").n.sum()
    rows = score_jobs.top_phrase_histories(spark, tables).collect()
    top = set(duckdb_result(tables, sql_checks.TOP_PHRASES_SQL).phrase)
    assert {(r.phrase, r.period) for r in rows} == {(p, str(d)) for p in top for d in range(1800, 2001, 10)} and len(rows) == 21 * len(top)
    for r in rows:
        assert r.n == used.get((r.phrase, r.period), 0)
        assert r.share == (pytest.approx(r.n / tokens[r.period]) if tokens.get(r.period) else None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streams_of_count_lines_match_reference(spark, scale):
    tables, key = sf_dir(scale), ["source", "shard", "line_no"]
    bad = duckdb_result(tables, sql_checks.MALFORMED_COUNT_LINES_SQL)
    assert_same_rows(streams.stream_quarantine_lines(spark, tables), bad.sort_values("written_at").drop_duplicates(key))
    good = duckdb_result(tables, sql_checks.PARSE_COUNT_LINES_SQL)
    hours = [x.assign(window_start=x.written_at.dt.floor("h")).groupby(["source", "window_start"]) for x in (good, bad)]
    want = pd.DataFrame({"valid": hours[0].size(), "malformed": hours[1].size(), "tokens": hours[0].n.sum()}).fillna(0).astype("int64")
    want["lines"] = want.valid + want.malformed
    assert_same_rows(streams.stream_hourly_line_arrivals(spark, tables), want.reset_index())


def test_scratch_folders_are_removed(spark):
    path = new_scratch_dir(spark, "removal")
    spark.range(3).write.parquet(path)
    local = path.removeprefix("file:")
    assert os.path.isdir(local)
    remove_scratch(spark)
    assert not os.path.exists(local)


def test_rescored_runs_report_invalid_lines(spark, tmp_dir):
    """Feature lines made up for the test."""
    line = "{}\tBx=1,Cx=2 Bxy=3,Cxy=4 By=5,Cy=6"
    rows = [(7, "a", 1, line.format("good one")), (7, "a", 2, "bad one\t"), *[(8, "b", 9, "worse one\tBx=-1,Cx=2 Bxy=3,Cxy=4 By=5,Cy=6")] * 2]
    spark.createDataFrame(rows, "run_id long, shard string, line_no long, line string").write.parquet(f"{tmp_dir}/feature_lines.parquet")
    spark.createDataFrame([(7, 1, "totalFgBigrams\t4")], "run_id long, line_no int, line string").write.parquet(f"{tmp_dir}/total_lines.parquet")
    scores = saved_runs.rescore_saved_features(spark, tmp_dir, f"{tmp_dir}/run").collect()
    assert {(r.run_id, r.phrase, r.score) for r in scores} == {(7, "good one", None), (7, "bad one", None), (8, "worse one", None)}
    bad = spark.read.parquet(f"{tmp_dir}/run/invalid_lines").collect()
    assert sorted(tuple(r) for r in bad) == [(7, "a", 2, "bad one"), (8, "b", 9, "worse one"), (8, "b", 9, "worse one")]


def test_find_phrases_scans_lines_once(spark, tmp_dir, monkeypatch):
    tables = sf_dir("sf0.001")
    read = spark.sparkContext.accumulator(0)

    def count(line):
        read.add(1)
        return line

    seen = F.udf(count, "string").asNondeterministic()  # called once per row that is read

    lines = score_jobs.count_lines(spark, tables)
    monkeypatch.setattr(score_jobs, "count_lines", lambda *_: lines.withColumn("line", seen("line")))
    scores = score_jobs.find_phrases(spark, tables, tmp_dir)
    assert scores.count() > 0 and read.value == lines.count()
    malformed = spark.read.parquet(f"{tmp_dir}/quarantine")
    assert_same_rows(malformed, duckdb_result(tables, sql_checks.MALFORMED_COUNT_LINES_SQL))
