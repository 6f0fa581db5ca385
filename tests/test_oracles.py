"""Each job against its DuckDB reference SQL on the sf0.01 tables."""

import pytest

from keyphrase.plans import count_jobs, saved_runs, score_jobs, sql_checks, text_jobs
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_result

SCORE_COLS = ("score", "phraseness", "informativeness")

CASES = [
    (count_jobs.parse_count_lines, sql_checks.PARSE_COUNT_LINES_SQL, ()),
    (count_jobs.malformed_count_lines, sql_checks.MALFORMED_COUNT_LINES_SQL, ()),
    (count_jobs.classify_count_rows, sql_checks.CLASSIFY_COUNT_ROWS_SQL, ()),
    (count_jobs.drop_stop_phrases, sql_checks.DROP_STOP_PHRASES_SQL, ()),
    (count_jobs.phrase_counts, sql_checks.PHRASE_COUNTS_SQL, ()),
    (count_jobs.corpus_stats, sql_checks.CORPUS_STATS_SQL, ()),
    (count_jobs.word_bigram_index, sql_checks.WORD_BIGRAM_INDEX_SQL, ()),
    (count_jobs.word_counts, sql_checks.WORD_COUNTS_SQL, ()),
    (count_jobs.bigram_features, sql_checks.BIGRAM_FEATURES_SQL, ()),
    (count_jobs.phrase_log_probs, sql_checks.PHRASE_LOG_PROBS_SQL, ("log_p_fg", "log_p_indep", "log_p_bg")),
    (score_jobs.find_phrases, sql_checks.FIND_PHRASES_SQL, SCORE_COLS),
    (score_jobs.top_phrases, sql_checks.TOP_PHRASES_SQL, SCORE_COLS),
    (score_jobs.top_collocations, sql_checks.TOP_COLLOCATIONS_SQL, SCORE_COLS),
    (score_jobs.new_phrases_in_foreground, sql_checks.NEW_PHRASES_IN_FOREGROUND_SQL, ("score",)),
    (score_jobs.find_phrases_decade_set, sql_checks.FIND_PHRASES_DECADE_SET_SQL, SCORE_COLS),
    (score_jobs.find_phrases_against_one_decade, sql_checks.FIND_PHRASES_AGAINST_ONE_DECADE_SQL, SCORE_COLS),
    (score_jobs.find_phrases_custom_stop_list, sql_checks.FIND_PHRASES_CUSTOM_STOP_LIST_SQL, SCORE_COLS),
    (count_jobs.check_count_files, sql_checks.CHECK_COUNT_FILES_SQL, ()),
    (count_jobs.compact_count_lines, sql_checks.COMPACT_COUNT_LINES_SQL, ()),
    (count_jobs.repeated_line_deliveries, sql_checks.REPEATED_LINE_DELIVERIES_SQL, ()),
    (count_jobs.kind_mismatch_lines, sql_checks.KIND_MISMATCH_LINES_SQL, ()),
    (count_jobs.counts_past_int32, sql_checks.COUNTS_PAST_INT32_SQL, ()),
    (count_jobs.decade_profile, sql_checks.DECADE_PROFILE_SQL, ()),
    (count_jobs.stop_filter_loss, sql_checks.STOP_FILTER_LOSS_SQL, ()),
    (count_jobs.hot_words, sql_checks.HOT_WORDS_SQL, ()),
    (count_jobs.bigram_words_without_unigrams, sql_checks.BIGRAM_WORDS_WITHOUT_UNIGRAMS_SQL, ()),
    (count_jobs.unigrams_outside_bigrams, sql_checks.UNIGRAMS_OUTSIDE_BIGRAMS_SQL, ()),
    (count_jobs.derive_stop_list, sql_checks.DERIVE_STOP_LIST_SQL, ()),
    (count_jobs.files_out_of_name_order, sql_checks.FILES_OUT_OF_NAME_ORDER_SQL, ()),
    (score_jobs.judgment_agreement, sql_checks.JUDGMENT_AGREEMENT_SQL, ("accepted_share",)),
    (saved_runs.validate_feature_lines, sql_checks.VALIDATE_FEATURE_LINES_SQL, ()),
    (saved_runs.parse_total_lines, sql_checks.PARSE_TOTAL_LINES_SQL, ()),
    (text_jobs.count_ngrams_documents, sql_checks.COUNT_NGRAMS_DOCUMENTS_SQL, ()),
    (text_jobs.count_ngrams_passages, sql_checks.COUNT_NGRAMS_PASSAGES_SQL, ()),
    (text_jobs.find_phrases_from_documents, sql_checks.FIND_PHRASES_FROM_DOCUMENTS_SQL, SCORE_COLS),
    (text_jobs.top_english_phrases, sql_checks.TOP_ENGLISH_PHRASES_SQL, SCORE_COLS),
    (text_jobs.find_decade_phrases_from_passages, sql_checks.FIND_DECADE_PHRASES_FROM_PASSAGES_SQL, SCORE_COLS),
    (text_jobs.find_phrases_by_source, sql_checks.FIND_PHRASES_BY_SOURCE_SQL, SCORE_COLS),
    (text_jobs.duplicate_passages, sql_checks.DUPLICATE_PASSAGES_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,float_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, float_cols, scale):
    tables = sf_dir(scale)
    assert_same_rows(job(spark, tables), duckdb_result(tables, sql), float_cols)
