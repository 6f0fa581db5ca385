"""Approximate jobs against exact answers, within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from keyphrase.operators.approx import heavy_hitters
from keyphrase.plans import approx_jobs, count_jobs, score_jobs
from keyphrase.plans.common import parsed_rows
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_corpus_stats_within_two_percent(spark, scale):
    exact = count_jobs.corpus_stats(spark, sf_dir(scale)).collect()[0]
    est = approx_jobs.approx_corpus_stats(spark, sf_dir(scale)).collect()[0]
    for name in ("total_bg_bigrams", "total_fg_bigrams", "total_fg_unigrams"):
        assert est[name] == exact[name]
    assert est["unique_bg_bigrams"] == est["unique_fg_bigrams"]
    for name in ("unique_bg_bigrams", "unique_fg_unigrams"):
        assert abs(est[name] - exact[name]) <= 0.02 * exact[name]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_vocabulary_by_decade(spark, scale):
    rows = count_jobs.drop_stop_phrases(spark, sf_dir(scale))
    big = F.col("phrase").contains(" ")
    exact = {
        r.period: (r.u, r.b)
        for r in rows.groupBy("period").agg(
            F.count_distinct(F.when(~big, F.col("phrase"))).alias("u"), F.count_distinct(F.when(big, F.col("phrase"))).alias("b")
        ).collect()
    }
    est = {r.period: (r.approx_unigrams, r.approx_bigrams) for r in approx_jobs.approx_vocabulary_by_decade(spark, sf_dir(scale)).collect()}
    assert set(est) == set(exact)
    for period, (u, b) in exact.items():
        eu, eb = est[period]
        assert abs(eu - u) <= max(0.03 * u, 2) and abs(eb - b) <= max(0.03 * b, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_heavy_bigrams_bounds(spark, scale):
    counts = count_jobs.phrase_counts(spark, sf_dir(scale)).filter(F.col("is_bigram"))
    n = counts.agg(F.sum("fg_count")).collect()[0][0]
    exact = {r.phrase: r.fg_count for r in counts.collect()}
    got = {r.phrase: r.est_fg_count for r in approx_jobs.approx_heavy_bigrams(spark, sf_dir(scale)).collect()}
    for phrase, f in exact.items():
        if f >= 0.001 * n:
            assert phrase in got
    for phrase, est in got.items():
        assert exact[phrase] >= (0.001 - 0.0001) * n
        assert abs(est - exact[phrase]) <= 0.0001 * n


def test_misra_gries_error_bound_with_tiny_capacity(spark):
    # made-up weighted items: a few heavy ones among many light ones
    rows = [(f"w{i % 50}", 1) for i in range(5000)] + [("hot", 3000), ("warm", 800)]
    df = spark.createDataFrame(rows, "phrase string, n long").repartition(4)
    total = sum(n for _, n in rows)
    est = {r.phrase: r.est for r in heavy_hitters(df, capacity=9).collect()}
    true = {}
    for p, n in rows:
        true[p] = true.get(p, 0) + n
    for p, f in true.items():
        assert f - total / 10 <= est.get(p, 0) <= f


def test_approx_score_quantiles_rank_error(spark):
    scores = sorted(r.score for r in score_jobs.find_phrases(spark, sf_dir("sf0.01")).collect() if r.score is not None)
    n = len(scores)
    for r in approx_jobs.approx_score_quantiles(spark, sf_dir("sf0.01")).collect():
        lo = scores[max(1, math.ceil((r.q - 0.005) * n)) - 1]
        hi = scores[min(n, math.ceil((r.q + 0.005) * n)) - 1]
        assert lo <= r.score <= hi


def test_sketch_top_phrases_recover_exact_top(spark):
    tables = sf_dir("sf0.01")
    est = {r.phrase for r in approx_jobs.approx_top_phrases_sketch(spark, tables).collect()}
    exact = {r.phrase for r in score_jobs.top_phrases(spark, tables).collect()}
    assert len(est) == 20 and len(est & exact) >= 18


def test_sketches_parse_the_count_lines_once(spark, monkeypatch):
    rows = parsed_rows(spark, sf_dir("sf0.001")).select("phrase", "period", "n")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(approx_jobs, "parsed_rows", lambda *_: rows.mapInArrow(counted, rows.schema))
    assert approx_jobs.approx_top_phrases_sketch(spark, "").count() == 20
    assert seen.value == rows.count()
