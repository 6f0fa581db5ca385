"""File sources and restart: TSV count files, saved stages rescored, resumed runs."""

import os

import pytest
from pyspark.sql import functions as F

from keyphrase.plans.pipeline import StageLayout, rescore_stage_tables, run_pipeline
from keyphrase.plans import score_jobs
from keyphrase.plans.common import parsed_rows
from keyphrase.sources import stages
from keyphrase.sources.count_lines import parse_count_lines
from keyphrase.sources.text_files import read_ngram_counts, union_ngram_counts
from tests.conftest import sf_dir
from tests.fixtures import BIGRAM_LINES, EXPECTED_SCORES, LINE_SCHEMA, UNIGRAM_LINES, count_line_rows
from tests.oracle import assert_same_rows

SCORES = ("score", "phraseness", "informativeness")


def test_tsv_count_files_round_trip(spark, tmp_dir):
    for name, lines in (("unigrams", UNIGRAM_LINES), ("bigrams", BIGRAM_LINES)):
        os.makedirs(os.path.join(tmp_dir, name))
        with open(os.path.join(tmp_dir, name, "part-00000"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = union_ngram_counts(read_ngram_counts(spark, f"{tmp_dir}/unigrams"), read_ngram_counts(spark, f"{tmp_dir}/bigrams"))
    assert rows.count() == len(UNIGRAM_LINES) + len(BIGRAM_LINES)
    scores = run_pipeline(spark, rows, StageLayout(f"{tmp_dir}/run")).scores
    got = {r.phrase: (r.score, r.phraseness, r.informativeness) for r in scores.collect()}
    for phrase, expected in EXPECTED_SCORES.items():
        assert got[phrase] == pytest.approx(expected, abs=1e-11)


def test_tsv_reader_fails_on_malformed_line(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "bad.tsv"), "w", encoding="utf-8") as fh:
        fh.write("ok\t1960\t1\nbroken line\n")
    with pytest.raises(Exception, match="malformed count line"):
        read_ngram_counts(spark, os.path.join(tmp_dir, "bad.tsv")).collect()
    assert read_ngram_counts(spark, os.path.join(tmp_dir, "bad.tsv"), on_error="drop").count() == 1


def test_rescored_stages_equal_full_run(spark, tmp_dir):
    rows = parse_count_lines(spark.createDataFrame(count_line_rows(), LINE_SCHEMA))
    full = run_pipeline(spark, rows, StageLayout(tmp_dir)).scores
    assert_same_rows(rescore_stage_tables(spark, tmp_dir), full.toPandas(), SCORES)


def test_resume_after_a_stopped_run(spark, tmp_dir):
    tables = sf_dir("sf0.01")
    layout = StageLayout(tmp_dir)
    rows = parsed_rows(spark, tables)
    # a stopped attempt: counts complete, features written without their commit marker
    stages.save(run_pipeline(spark, rows, StageLayout(tmp_dir + "-first")).phrase_counts, layout.path("phrase_counts"))
    stages.save(spark.createDataFrame([("junk",)], "phrase string"), layout.path("bigram_features"))
    os.remove(os.path.join(layout.path("bigram_features"), "_SUCCESS"))
    result = run_pipeline(spark, rows.filter(F.lit(False)), layout, resume=True)
    assert result.reused == {"phrase_counts": True, "corpus_stats": False, "bigram_features": False, "phrase_scores": False}
    assert_same_rows(result.scores, score_jobs.scored_phrases(spark, tables).toPandas(), SCORES)
