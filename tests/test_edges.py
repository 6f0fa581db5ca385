"""Edge cases of parsing, counting and scoring, on small made-up count lines."""

import pytest
from pyspark.sql import functions as F

from keyphrase.operators.counts import corpus_stats, drop_stop_phrases, phrase_counts
from keyphrase.operators.features import bigram_features
from keyphrase.plans.pipeline import score_in_memory
from keyphrase.sources.count_lines import malformed_count_lines, parse_count_lines
from keyphrase.sources.sinks import write_phrase_scores
from tests.fixtures import BIGRAM_LINES, EXPECTED_SCORES, LINE_SCHEMA, UNIGRAM_LINES, count_line_rows


def _lines(spark, unigrams, bigrams):
    return spark.createDataFrame(count_line_rows(unigrams, bigrams), LINE_SCHEMA)


def _scores(spark, unigrams, bigrams):
    rows = parse_count_lines(_lines(spark, unigrams, bigrams))
    return {r.phrase: (r.score, r.phraseness, r.informativeness) for r in score_in_memory(rows).collect()}


def test_kind_follows_text_not_file(spark):
    swapped = _scores(spark, BIGRAM_LINES, UNIGRAM_LINES)
    for phrase, expected in EXPECTED_SCORES.items():
        assert swapped[phrase] == pytest.approx(expected, abs=1e-11)


def test_malformed_lines_are_quarantined_or_fail(spark):
    bad = ["", "x\t1960", "x\t1960\tabc", "x\t1960\t 5", "x\t1960\t-1", "x\t1960\t+7", "x\t1960\t5.0",
           "x\t1960\t99999999999999999999", "x\t1960\t9223372036854775808", "x 5 1960"]
    good = ["ok\t1960\t1\textra", '"quoted word\t1960\t5', "big\t1960\t9223372036854775807"]
    lines = _lines(spark, good + bad, [])
    parsed = {r.phrase: r.n for r in parse_count_lines(lines).collect()}
    assert parsed == {"ok": 1, '"quoted word': 5, "big": 9223372036854775807}
    reasons = [r.reason for r in malformed_count_lines(lines).orderBy("line_no").collect()]
    assert reasons == ["too_few_fields", "too_few_fields"] + ["bad_count"] * 7 + ["too_few_fields"]
    with pytest.raises(Exception, match="malformed count line"):
        parse_count_lines(lines, on_error="fail").collect()


def test_counts_do_not_wrap_at_32_bits(spark):
    rows = parse_count_lines(_lines(spark, [], ["big deal\t1960\t2000000000"] * 2))
    assert phrase_counts(rows).collect()[0].fg_count == 4000000000


def test_odd_spacing_and_commas(spark):
    lines = ["new york city\t1960\t2", " lead\t1960\t1", "new \t1960\t1", "a  b\t1970\t1", "well, then\t1960\t3", "new\t1960\t4"]
    rows = parse_count_lines(_lines(spark, [], lines))
    feats = {r.phrase: r for r in bigram_features(phrase_counts(drop_stop_phrases(rows))).collect()}
    assert feats["new york city"].fg_x == 4 and feats["new york city"].fg_y == 0
    assert feats[" lead"].fg_x == 0 and feats["new "].fg_x == 4 and feats["new "].fg_y == 0
    assert "a  b" not in feats  # 'a' is a stop word
    assert "well, then" in feats


def test_no_unigrams_gives_null_phraseness(spark):
    got = _scores(spark, [], BIGRAM_LINES)
    for score, phraseness, informativeness in got.values():
        assert score is None and phraseness is None and informativeness is not None


def test_empty_input_gives_zero_stats(spark):
    rows = parse_count_lines(_lines(spark, ["the\t1960\t5"], ["of it\t1960\t3"]))
    counts = phrase_counts(drop_stop_phrases(rows))
    assert counts.count() == 0
    assert set(corpus_stats(counts).collect()[0].asDict().values()) == {0}


def test_score_files_are_sorted_and_round_trip(spark, tmp_dir):
    rows = parse_count_lines(_lines(spark, UNIGRAM_LINES, BIGRAM_LINES))
    scores = score_in_memory(rows)
    write_phrase_scores(scores, tmp_dir, partitions=3)
    import glob

    seen = {}
    for path in glob.glob(f"{tmp_dir}/part-*"):
        lines = open(path, encoding="utf-8").read().splitlines()
        phrases = [ln.split("\t")[0] for ln in lines]
        assert phrases == sorted(phrases, key=lambda p: p.encode())
        for ln in lines:
            fields = ln.split("\t")
            assert len(fields) == 4
            seen[fields[0]] = tuple(float(x) for x in fields[1:])
    assert seen.keys() == EXPECTED_SCORES.keys()
    for phrase, expected in EXPECTED_SCORES.items():
        assert seen[phrase] == pytest.approx(expected, abs=1e-11)


def test_bg_word_counts_do_not_matter(spark):
    rows = parse_count_lines(_lines(spark, UNIGRAM_LINES, BIGRAM_LINES))
    zeroed = rows.withColumn("n", F.when(~F.col("phrase").contains(" ") & (F.col("period") != "1960"), F.lit(0)).otherwise(F.col("n")))
    got = {r.phrase: (r.score, r.phraseness, r.informativeness) for r in score_in_memory(zeroed).collect()}
    for phrase, expected in EXPECTED_SCORES.items():
        assert got[phrase] == pytest.approx(expected, abs=1e-11)
