import pytest
from pyspark.sql import functions as F

from keyphrase.operators.counts import corpus_stats, drop_stop_phrases, phrase_counts
from keyphrase.operators.features import bigram_features, word_bigram_index, word_counts, features_from_word_counts
from keyphrase.plans.pipeline import StageLayout, run_pipeline, score_in_memory
from keyphrase.sources.count_lines import parse_count_lines
from tests.fixtures import (
    EXPECTED_FEATURES,
    EXPECTED_SCORES,
    EXPECTED_STATS,
    LINE_SCHEMA,
    count_line_rows,
)


@pytest.fixture
def rows(spark):
    lines = spark.createDataFrame(count_line_rows(), LINE_SCHEMA)
    return parse_count_lines(lines)


def _counts(rows):
    return phrase_counts(drop_stop_phrases(rows))


def test_unigram_counts(rows):
    got = {r.phrase: (r.bg_count, r.fg_count) for r in _counts(rows).filter(~F.col("is_bigram")).collect()}
    assert got == {
        "new": (50, 40), "york": (25, 20), "space": (5, 25), "race": (10, 15),
        "very": (12, 8), "disco": (9, 0), "The": (0, 7),
    }


def test_corpus_stats(rows):
    assert corpus_stats(_counts(rows)).collect()[0].asDict() == EXPECTED_STATS


def test_features(rows):
    got = {r.phrase: tuple(r)[1:] for r in bigram_features(_counts(rows)).collect()}
    assert got == EXPECTED_FEATURES


def test_word_tables(rows):
    counts = _counts(rows)
    assert word_counts(counts).count() == 12
    assert word_bigram_index(counts).count() == 11
    pivoted = {r.phrase: tuple(r)[1:] for r in features_from_word_counts(word_counts(counts), counts).collect()}
    assert pivoted == EXPECTED_FEATURES


def _check_scores(scores):
    got = {r.phrase: (r.score, r.phraseness, r.informativeness) for r in scores.collect()}
    assert set(got) == set(EXPECTED_SCORES)
    for phrase, expected in EXPECTED_SCORES.items():
        assert got[phrase] == pytest.approx(expected, abs=1e-11)


def test_scores_in_memory(rows):
    _check_scores(score_in_memory(rows))


def test_scores_with_stages(spark, rows, tmp_dir):
    result = run_pipeline(spark, rows, StageLayout(tmp_dir))
    _check_scores(result.scores)
    assert not any(result.reused.values())
    again = run_pipeline(spark, rows.filter(F.lit(False)), StageLayout(tmp_dir), resume=True)
    assert all(again.reused.values())
    _check_scores(again.scores)
