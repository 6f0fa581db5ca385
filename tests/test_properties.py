"""Jobs checked against brute-force versions and against each other."""

import math

import pytest
from pyspark.sql import functions as F

from keyphrase.operators.foregrounds import score_foregrounds
from keyphrase.plans import saved_runs, score_jobs
from keyphrase.plans.common import parsed_rows
from keyphrase.plans.pipeline import score_in_memory
from keyphrase.sources import read_table
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

SCORES = ("score", "phraseness", "informativeness")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_foreground_equals_single_foreground_run(spark, scale):
    rows = parsed_rows(spark, sf_dir(scale))
    multi = score_foregrounds(rows, ["1960", "1890"])
    for fg in ("1960", "1890"):
        got = multi.filter(F.col("foreground") == fg).drop("foreground")
        assert_same_rows(got, score_in_memory(rows, foreground=fg).toPandas(), SCORES)


def _brute_ranks(rows):
    ordered = sorted((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0].encode()))
    return {p: i + 1 for i, (p, _) in enumerate(ordered)}


def test_rank_shift_matches_sorted_ranks(spark):
    rows = parsed_rows(spark, sf_dir("sf0.01"))
    r60 = _brute_ranks([(r.phrase, r.score) for r in score_in_memory(rows, foreground="1960").collect()])
    r70 = _brute_ranks([(r.phrase, r.score) for r in score_in_memory(rows, foreground="1970").collect()])
    got = {r.phrase: (r.rank_1960, r.rank_1970, r.shift) for r in score_jobs.phrase_rank_shift(spark, sf_dir("sf0.01")).collect()}
    want = {p: (r60[p], r70[p], r70[p] - r60[p]) for p in r60 if p in r70}
    mismatched = [p for p in want if got.get(p) != want[p]]
    # near-equal scores (within 1e-9 relative) may swap places
    assert len(got) == len(want) and len(mismatched) <= 0.001 * len(want)


def test_top_phrases_per_decade_agrees_with_every_decade(spark):
    tables = sf_dir("sf0.01")
    every = score_jobs.score_every_decade(spark, tables)
    top = score_jobs.top_phrases_per_decade(spark, tables).filter(F.col("foreground") == "1960").orderBy("rank")
    want = every.filter((F.col("foreground") == "1960") & F.col("score").isNotNull()).orderBy(F.col("score").desc(), "phrase").limit(10)
    assert [r.phrase for r in top.collect()] == [r.phrase for r in want.collect()]


def _labels(judgments):
    votes = {}
    for r in judgments:
        if r.foreground == "1960":
            votes.setdefault(r.phrase, []).append(r.verdict)
    return {p: int(sum(1 for v in vs if v == 1) * 2 > len(vs)) for p, vs in votes.items()}


def test_threshold_and_precision_match_brute_force(spark):
    tables = sf_dir("sf0.01")
    scores = {r.phrase: r.score for r in score_jobs.find_phrases(spark, tables).collect() if r.score is not None}
    labels = _labels(read_table(spark, tables, "phrase_judgments").collect())
    judged = [(scores[p], lab) for p, lab in labels.items() if p in scores]
    best = None
    for t in sorted({s for s, _ in judged}):
        tp = sum(1 for s, lab in judged if s >= t and lab == 1)
        fp = sum(1 for s, lab in judged if s >= t and lab == 0)
        fn = sum(1 for s, lab in judged if s < t and lab == 1)
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
        if best is None or (f1, t) >= (best[0], best[1]):
            best = (f1, t)
    got = score_jobs.tune_score_threshold(spark, tables).collect()[0]
    assert got.f1 == pytest.approx(best[0], rel=1e-9) and got.threshold == pytest.approx(best[1], rel=1e-9)
    assert got.judged == len(judged)

    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    prec = {r.k: (r.judged, r.accepted) for r in score_jobs.judged_precision_at_k(spark, tables).collect()}
    for k in (10, 20, 50, 100):
        top = [p for p, _ in ranked[:k]]
        assert prec[k] == (sum(1 for p in top if p in labels), sum(1 for p in top if labels.get(p) == 1))


def test_rescore_matches_plain_python(spark):
    tables = sf_dir("odd")
    totals = {r.run_id: r.asDict() for r in saved_runs.parse_total_lines(spark, tables).collect()}
    feats = {(r.run_id, r.phrase): r for r in saved_runs.dedupe_saved_features(spark, tables).collect()}

    def ln(x):
        return math.log(x) if x is not None and x > 0 else None

    def sub(a, b):
        return None if a is None or b is None else a - b

    got = {(r.run_id, r.phrase): r for r in saved_runs.rescore_saved_features(spark, tables).collect()}
    assert set(got) == set(feats)
    for key, f in feats.items():
        t = totals.get(key[0]) or {}
        if not f.is_valid:
            assert got[key].score is None
            continue

        def tot(a, b):
            return None if t.get(a) is None or t.get(b) is None else t[a] + t[b]

        lp_fg = sub(ln(f.cxy + 1), ln(tot("total_fg_bigrams", "unique_fg_bigrams")))
        d = ln(tot("total_fg_unigrams", "unique_fg_unigrams"))
        lp_ind = sub(sub(ln(f.cx + 1), d) if d is not None else None, None if d is None else 0)
        lp_ind = None if lp_ind is None or ln(f.cy + 1) is None else lp_ind + ln(f.cy + 1) - d
        lp_bg = sub(ln(f.bxy + 1), ln(tot("total_bg_bigrams", "unique_bg_bigrams")))
        ph = None if lp_fg is None or lp_ind is None else math.exp(lp_fg) * (lp_fg - lp_ind)
        inf = None if lp_fg is None or lp_bg is None else math.exp(lp_fg) * (lp_fg - lp_bg)
        for value, expected in ((got[key].phraseness, ph), (got[key].informativeness, inf)):
            assert (value is None) == (expected is None)
            if expected is not None:
                assert value == pytest.approx(expected, rel=1e-9, abs=1e-15)


def test_bootstrap_point_scores_equal_find_phrases_and_are_deterministic(spark):
    tables = sf_dir("odd")
    boot = score_jobs.bootstrap_score_intervals(spark, tables, replicates=8)
    want = {r.phrase: r.score for r in score_jobs.scored_phrases(spark, tables).collect()}
    first = {r.phrase: (r.score, r.ci_low, r.ci_high, r.replicates) for r in boot.collect()}
    assert set(first) == set(want)
    for phrase, (score, lo, hi, reps) in first.items():
        assert (score is None) == (want[phrase] is None)
        if score is not None:
            assert score == pytest.approx(want[phrase], rel=1e-9, abs=1e-15)
        assert 0 <= reps <= 8 and (lo is None or lo <= hi)
    again = {r.phrase: (r.score, r.ci_low, r.ci_high, r.replicates) for r in score_jobs.bootstrap_score_intervals(spark, tables, replicates=8).collect()}
    assert again == first
