"""Reference SQL (DuckDB dialect) stating what the jobs return, used as a test oracle.

Each constant computes one job's result over the input tables registered as views under
their own names. They restate the rules plainly (split, filter, group, join) so the Spark
plans can be checked against an independent engine.
"""

from __future__ import annotations

# The 15 default stop words, as a DuckDB list literal.
_STOP_LIST = "['i', 'the', 'to', 'and', 'a', 'an', 'of', 'it', 'you', 'that', 'in', 'my', 'is', 'was', 'for']"


def _ln(expr: str) -> str:
    # Spark's ln is NULL for zero or negative input; DuckDB's is not, so guard it.
    return f"(CASE WHEN ({expr}) > 0 THEN ln({expr}) END)"


_RAW_LINES = """raw AS (
    SELECT 'unigram_lines' AS source, shard, line_no, written_at, line FROM unigram_lines
    UNION ALL
    SELECT 'bigram_lines' AS source, shard, line_no, written_at, line FROM bigram_lines
), split_lines AS (
    SELECT *, string_split(line, chr(9)) AS f FROM raw
), tagged AS (
    SELECT source, shard, line_no, written_at, line, f[1] AS phrase, f[2] AS period, f[3] AS count_text,
           CASE WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f[3], '[0-9]{1,19}')
                     OR (length(f[3]) = 19 AND f[3] > '9223372036854775807') THEN 'bad_count'
           END AS reason
    FROM split_lines
), parsed AS (
    SELECT source, shard, line_no, written_at, phrase, period, TRY_CAST(count_text AS BIGINT) AS n
    FROM tagged WHERE reason IS NULL
)"""


def _scored(rows: str, fg: str = "period = '1960'", stop: str = f"list_has_any(string_split(phrase, ' '), {_STOP_LIST})") -> str:
    """CTE chain from a ``rows`` CTE (phrase, period, n) to ``scores``, ``counts``, ``stats``, ``features``."""
    return f"""kept AS (
    SELECT * FROM {rows} WHERE NOT coalesce({stop}, false)
), counts AS (
    SELECT phrase, strpos(phrase, ' ') > 0 AS is_bigram,
           CAST(sum(CASE WHEN coalesce({fg}, false) THEN 0 ELSE n END) AS BIGINT) AS bg_count,
           CAST(sum(CASE WHEN coalesce({fg}, false) THEN n ELSE 0 END) AS BIGINT) AS fg_count
    FROM kept GROUP BY phrase
), stats AS (
    SELECT CAST(coalesce(sum(bg_count) FILTER (WHERE is_bigram), 0) AS BIGINT) AS total_bg_bigrams,
           CAST(coalesce(sum(fg_count) FILTER (WHERE is_bigram), 0) AS BIGINT) AS total_fg_bigrams,
           CAST(coalesce(sum(fg_count) FILTER (WHERE NOT is_bigram), 0) AS BIGINT) AS total_fg_unigrams,
           CAST(count(*) FILTER (WHERE is_bigram) AS BIGINT) AS unique_bg_bigrams,
           CAST(count(*) FILTER (WHERE is_bigram) AS BIGINT) AS unique_fg_bigrams,
           CAST(count(*) FILTER (WHERE NOT is_bigram) AS BIGINT) AS unique_fg_unigrams
    FROM counts
), bigrams AS (
    SELECT phrase, string_split(phrase, ' ')[1] AS x, string_split(phrase, ' ')[2] AS y, bg_count, fg_count
    FROM counts WHERE is_bigram
), unigrams AS (
    SELECT phrase AS word, bg_count, fg_count FROM counts WHERE NOT is_bigram
), features AS (
    SELECT b.phrase,
           coalesce(ux.bg_count, 0) AS bg_x, coalesce(ux.fg_count, 0) AS fg_x,
           b.bg_count AS bg_xy, b.fg_count AS fg_xy,
           coalesce(uy.bg_count, 0) AS bg_y, coalesce(uy.fg_count, 0) AS fg_y
    FROM bigrams b LEFT JOIN unigrams ux ON ux.word = b.x LEFT JOIN unigrams uy ON uy.word = b.y
), logp AS (
    SELECT f.phrase, f.bg_xy, f.fg_xy, s.*,
           {_ln('f.fg_xy + 1.0')} - {_ln('s.total_fg_bigrams + s.unique_fg_bigrams + 0.0')} AS log_p_fg,
           {_ln('f.fg_x + 1.0')} - {_ln('s.total_fg_unigrams + s.unique_fg_unigrams + 0.0')}
             + {_ln('f.fg_y + 1.0')} - {_ln('s.total_fg_unigrams + s.unique_fg_unigrams + 0.0')} AS log_p_indep,
           {_ln('f.bg_xy + 1.0')} - {_ln('s.total_bg_bigrams + s.unique_bg_bigrams + 0.0')} AS log_p_bg
    FROM features f CROSS JOIN stats s
), parts AS (
    SELECT phrase, exp(log_p_fg) * (log_p_fg - log_p_indep) + 0.0 AS phraseness,
           exp(log_p_fg) * (log_p_fg - log_p_bg) + 0.0 AS informativeness
    FROM logp
), scores AS (
    SELECT phrase, phraseness + informativeness AS score, phraseness, informativeness FROM parts
)"""


_PIPELINE = f"WITH {_RAW_LINES}, {_scored('parsed')}"


def _top(source: str, k: int, by: str = "score") -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY {by} DESC, phrase) AS INTEGER) AS rank, phrase, score, phraseness, informativeness
FROM {source} WHERE {by} IS NOT NULL ORDER BY {by} DESC, phrase LIMIT {k}"""


PARSE_COUNT_LINES_SQL = f"WITH {_RAW_LINES} SELECT * FROM parsed"
MALFORMED_COUNT_LINES_SQL = f"WITH {_RAW_LINES} SELECT source, shard, line_no, written_at, line, reason FROM tagged WHERE reason IS NOT NULL"
CLASSIFY_COUNT_ROWS_SQL = f"""WITH {_RAW_LINES}
SELECT *, strpos(phrase, ' ') > 0 AS is_bigram, period = '1960' AS is_foreground,
       list_has_any(string_split(phrase, ' '), {_STOP_LIST}) AS has_stop
FROM parsed"""
DROP_STOP_PHRASES_SQL = f"{_PIPELINE} SELECT source, shard, line_no, written_at, phrase, period, n FROM kept"
PHRASE_COUNTS_SQL = f"{_PIPELINE} SELECT * FROM counts"
CORPUS_STATS_SQL = f"{_PIPELINE} SELECT * FROM stats"
WORD_BIGRAM_INDEX_SQL = f"{_PIPELINE} SELECT x AS word, phrase FROM bigrams UNION SELECT y AS word, phrase FROM bigrams"
WORD_COUNTS_SQL = f"""{_PIPELINE}
SELECT b.phrase, CAST(p.pos AS INTEGER) AS pos, p.word, coalesce(u.bg_count, 0) AS bg_count, coalesce(u.fg_count, 0) AS fg_count
FROM bigrams b CROSS JOIN LATERAL (SELECT 0 AS pos, b.x AS word UNION ALL SELECT 1, b.y) p
LEFT JOIN unigrams u ON u.word = p.word"""
BIGRAM_FEATURES_SQL = f"{_PIPELINE} SELECT * FROM features"
PHRASE_LOG_PROBS_SQL = f"""{_PIPELINE}
SELECT phrase, total_bg_bigrams, total_fg_bigrams, total_fg_unigrams, unique_bg_bigrams, unique_fg_bigrams,
       unique_fg_unigrams, log_p_fg, log_p_indep, log_p_bg FROM logp"""
FIND_PHRASES_SQL = f"{_PIPELINE} SELECT * FROM scores"
TOP_PHRASES_SQL = f"{_PIPELINE} {_top('scores', 20)}"
TOP_COLLOCATIONS_SQL = f"{_PIPELINE} {_top('scores', 20, 'phraseness')}"
NEW_PHRASES_IN_FOREGROUND_SQL = f"""{_PIPELINE}
SELECT f.phrase, f.fg_xy, s.score FROM features f JOIN scores s USING (phrase) WHERE f.bg_xy = 0 AND f.fg_xy > 0"""
_DECADE_SET = "period IN ('1960', '1970')"
FIND_PHRASES_DECADE_SET_SQL = f"WITH {_RAW_LINES}, {_scored('parsed', fg=_DECADE_SET)} SELECT * FROM scores"
FIND_PHRASES_AGAINST_ONE_DECADE_SQL = f"""WITH {_RAW_LINES}, two AS (SELECT * FROM parsed WHERE period IN ('1960', '1950')),
{_scored('two')} SELECT * FROM scores"""
FIND_PHRASES_CUSTOM_STOP_LIST_SQL = f"""WITH {_RAW_LINES}, terms AS (
    SELECT list(DISTINCT term) FILTER (WHERE term IS NOT NULL) AS t FROM stop_terms WHERE list_name = 'hand_typed'
), {_scored('parsed', stop="list_has_any(string_split(phrase, ' '), (SELECT t FROM terms))")} SELECT * FROM scores"""
CHECK_COUNT_FILES_SQL = f"""WITH {_RAW_LINES}
SELECT source, shard, written_at, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
       min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_malformed_line
FROM tagged GROUP BY source, shard, written_at"""
COMPACT_COUNT_LINES_SQL = f"WITH {_RAW_LINES} SELECT phrase, period, CAST(sum(n) AS BIGINT) AS n, count(*) AS rows FROM parsed GROUP BY phrase, period"
REPEATED_LINE_DELIVERIES_SQL = f"""WITH {_RAW_LINES}
SELECT source, shard, line_no, count(*) AS deliveries, count(DISTINCT written_at) AS versions,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at, arg_max(line, written_at) AS line
FROM raw GROUP BY source, shard, line_no HAVING count(*) > 1"""
KIND_MISMATCH_LINES_SQL = f"""WITH {_RAW_LINES}, shaped AS (
    SELECT *, string_split(phrase, ' ') AS p FROM parsed
)
SELECT source, shard, line_no, written_at, phrase, issue FROM (
    SELECT *, CASE WHEN phrase = '' OR list_contains(p, '') THEN 'empty_word'
                   WHEN len(p) >= 3 THEN 'extra_words'
                   WHEN source = 'bigram_lines' AND strpos(phrase, ' ') = 0 THEN 'no_space'
                   WHEN source = 'unigram_lines' AND strpos(phrase, ' ') > 0 THEN 'space_in_unigram' END AS issue
    FROM shaped) WHERE issue IS NOT NULL"""
COUNTS_PAST_INT32_SQL = f"{_PIPELINE} SELECT * FROM counts WHERE bg_count > 2147483647 OR fg_count > 2147483647"
DECADE_PROFILE_SQL = f"""WITH {_RAW_LINES}
SELECT period, count(*) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE strpos(phrase, ' ') = 0), 0) AS BIGINT) AS unigram_tokens,
       CAST(coalesce(sum(n) FILTER (WHERE strpos(phrase, ' ') > 0), 0) AS BIGINT) AS bigram_tokens,
       count(DISTINCT phrase) FILTER (WHERE strpos(phrase, ' ') = 0) AS distinct_unigrams,
       count(DISTINCT phrase) FILTER (WHERE strpos(phrase, ' ') > 0) AS distinct_bigrams
FROM parsed GROUP BY period"""
STOP_FILTER_LOSS_SQL = f"""WITH {_RAW_LINES}, c AS (
    SELECT *, list_has_any(string_split(phrase, ' '), {_STOP_LIST}) AS has_stop FROM parsed
)
SELECT period, count(*) FILTER (WHERE has_stop) AS dropped_rows,
       CAST(coalesce(sum(n) FILTER (WHERE has_stop), 0) AS BIGINT) AS dropped_tokens,
       count(*) FILTER (WHERE NOT has_stop) AS kept_rows,
       CAST(coalesce(sum(n) FILTER (WHERE NOT has_stop), 0) AS BIGINT) AS kept_tokens
FROM c GROUP BY period"""
_INDEX = "idx AS (SELECT x AS word, phrase FROM bigrams UNION SELECT y AS word, phrase FROM bigrams)"
HOT_WORDS_SQL = f"""{_PIPELINE}, {_INDEX}, per_word AS (
    SELECT i.word, count(*) AS bigrams, CAST(sum(b.bg_count + b.fg_count) AS BIGINT) AS tokens
    FROM idx i JOIN bigrams b USING (phrase) GROUP BY i.word
)
SELECT CAST(row_number() OVER (ORDER BY bigrams DESC, tokens DESC, word) AS INTEGER) AS rank, word, bigrams, tokens
FROM per_word ORDER BY bigrams DESC, tokens DESC, word LIMIT 100"""
BIGRAM_WORDS_WITHOUT_UNIGRAMS_SQL = f"""{_PIPELINE}, {_INDEX}
SELECT word, count(*) AS bigrams FROM idx WHERE word NOT IN (SELECT word FROM unigrams) GROUP BY word"""
UNIGRAMS_OUTSIDE_BIGRAMS_SQL = f"""{_PIPELINE}, {_INDEX}
SELECT word AS phrase, bg_count, fg_count FROM unigrams WHERE word NOT IN (SELECT word FROM idx)"""
DERIVE_STOP_LIST_SQL = f"""WITH {_RAW_LINES}, totals AS (
    SELECT phrase, CAST(sum(n) AS BIGINT) AS n FROM parsed WHERE phrase <> '' AND strpos(phrase, ' ') = 0 GROUP BY phrase
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, phrase) AS INTEGER) AS rank, phrase, n, list_contains({_STOP_LIST}, phrase) AS in_default
FROM totals ORDER BY n DESC, phrase LIMIT 15"""
FILES_OUT_OF_NAME_ORDER_SQL = f"""WITH {_RAW_LINES}, files AS (
    SELECT source, shard, min(written_at) AS first_written_at FROM raw GROUP BY source, shard
)
SELECT a.source, a.shard, a.first_written_at, count(*) AS ahead
FROM files a JOIN files b ON a.source = b.source AND b.shard > a.shard AND b.first_written_at < a.first_written_at
GROUP BY a.source, a.shard, a.first_written_at"""
JUDGMENT_AGREEMENT_SQL = """SELECT phrase, foreground, count(*) AS judgments, count(DISTINCT judge) AS judges,
       count(*) FILTER (WHERE verdict = 1) AS accepted, count(*) FILTER (WHERE verdict = 1) / count(*) AS accepted_share
FROM phrase_judgments GROUP BY phrase, foreground"""
_VALID_FEATURES = """fl AS (
    SELECT run_id, shard, line_no, string_split(line, chr(9))[1] AS phrase,
           regexp_extract(coalesce(string_split(line, chr(9))[2], ''),
             '^Bx=([0-9]{1,19}),Cx=([0-9]{1,19}) Bxy=([0-9]{1,19}),Cxy=([0-9]{1,19}) By=([0-9]{1,19}),Cy=([0-9]{1,19})$',
             ['bx', 'cx', 'bxy', 'cxy', 'by', 'cy']) AS g
    FROM feature_lines
), checked AS (
    SELECT *, g.bx <> '' AND list_bool_and([length(v) < 19 OR v <= '9223372036854775807' FOR v IN [g.bx, g.cx, g.bxy, g.cxy, g.by, g.cy]]) AS ok
    FROM fl
), features AS (
    SELECT run_id, shard, line_no, phrase,
           CASE WHEN ok THEN TRY_CAST(g.bx AS BIGINT) END AS bx, CASE WHEN ok THEN TRY_CAST(g.cx AS BIGINT) END AS cx,
           CASE WHEN ok THEN TRY_CAST(g.bxy AS BIGINT) END AS bxy, CASE WHEN ok THEN TRY_CAST(g.cxy AS BIGINT) END AS cxy,
           CASE WHEN ok THEN TRY_CAST(g.by AS BIGINT) END AS by, CASE WHEN ok THEN TRY_CAST(g.cy AS BIGINT) END AS cy,
           coalesce(ok, false) AS is_valid
    FROM checked
)"""
VALIDATE_FEATURE_LINES_SQL = f"WITH {_VALID_FEATURES} SELECT * FROM features"
_TOTALS = """named AS (
    SELECT run_id, split_part(line, chr(9), 1) AS name,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS value_text
    FROM total_lines
), valid AS (
    SELECT run_id, name, CAST(value_text AS BIGINT) AS value FROM named
    WHERE regexp_full_match(value_text, '[0-9]{1,19}') AND (length(value_text) < 19 OR value_text <= '9223372036854775807')
), per_run AS (
    SELECT run_id,
      CASE WHEN min(value) FILTER (WHERE name = 'totalBgBigrams') = max(value) FILTER (WHERE name = 'totalBgBigrams') THEN min(value) FILTER (WHERE name = 'totalBgBigrams') END AS total_bg_bigrams,
      CASE WHEN min(value) FILTER (WHERE name = 'totalFgBigrams') = max(value) FILTER (WHERE name = 'totalFgBigrams') THEN min(value) FILTER (WHERE name = 'totalFgBigrams') END AS total_fg_bigrams,
      CASE WHEN min(value) FILTER (WHERE name = 'totalFgUnigrams') = max(value) FILTER (WHERE name = 'totalFgUnigrams') THEN min(value) FILTER (WHERE name = 'totalFgUnigrams') END AS total_fg_unigrams,
      CASE WHEN min(value) FILTER (WHERE name = 'uniqueBgBigrams') = max(value) FILTER (WHERE name = 'uniqueBgBigrams') THEN min(value) FILTER (WHERE name = 'uniqueBgBigrams') END AS unique_bg_bigrams,
      CASE WHEN min(value) FILTER (WHERE name = 'uniqueFgBigrams') = max(value) FILTER (WHERE name = 'uniqueFgBigrams') THEN min(value) FILTER (WHERE name = 'uniqueFgBigrams') END AS unique_fg_bigrams,
      CASE WHEN min(value) FILTER (WHERE name = 'uniqueFgUnigrams') = max(value) FILTER (WHERE name = 'uniqueFgUnigrams') THEN min(value) FILTER (WHERE name = 'uniqueFgUnigrams') END AS unique_fg_unigrams
    FROM valid GROUP BY run_id
), runs AS (
    SELECT run_id FROM total_lines UNION SELECT run_id FROM feature_lines
), totals AS (
    SELECT r.run_id, p.total_bg_bigrams, p.total_fg_bigrams, p.total_fg_unigrams, p.unique_bg_bigrams,
           p.unique_fg_bigrams, p.unique_fg_unigrams,
           p.total_bg_bigrams IS NOT NULL AND p.total_fg_bigrams IS NOT NULL AND p.total_fg_unigrams IS NOT NULL
           AND p.unique_bg_bigrams IS NOT NULL AND p.unique_fg_bigrams IS NOT NULL AND p.unique_fg_unigrams IS NOT NULL AS complete
    FROM runs r LEFT JOIN per_run p USING (run_id)
)"""
PARSE_TOTAL_LINES_SQL = f"WITH {_TOTALS} SELECT * FROM totals"
_TEXT_NGRAMS = """segs AS (
    SELECT {period} AS period, unnest(regexp_split_to_array(lower(text), '[^\\p{{L}} ]+')) AS seg
    FROM {table} WHERE text IS NOT NULL AND {period} IS NOT NULL
), words AS (
    SELECT period, regexp_extract_all(seg, '\\p{{L}}+') AS w FROM segs
), grams AS (
    SELECT period, unnest(w) AS phrase FROM words
    UNION ALL
    SELECT period, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS phrase FROM words WHERE len(w) >= 2
), ngram_counts AS (
    SELECT phrase, period, count(*) AS n FROM grams GROUP BY phrase, period
)"""
COUNT_NGRAMS_DOCUMENTS_SQL = "WITH " + _TEXT_NGRAMS.format(period="lang", table="documents") + " SELECT * FROM ngram_counts"
COUNT_NGRAMS_PASSAGES_SQL = "WITH " + _TEXT_NGRAMS.format(period="decade", table="passages") + " SELECT * FROM ngram_counts"
FIND_PHRASES_FROM_DOCUMENTS_SQL = (
    "WITH " + _TEXT_NGRAMS.format(period="lang", table="documents") + ", " + _scored("ngram_counts", fg="period = 'en'") + " SELECT * FROM scores"
)
TOP_ENGLISH_PHRASES_SQL = (
    "WITH " + _TEXT_NGRAMS.format(period="lang", table="documents") + ", " + _scored("ngram_counts", fg="period = 'en'") + " " + _top("scores", 20)
)
FIND_DECADE_PHRASES_FROM_PASSAGES_SQL = (
    "WITH " + _TEXT_NGRAMS.format(period="decade", table="passages") + ", " + _scored("ngram_counts") + " SELECT * FROM scores"
)
FIND_PHRASES_BY_SOURCE_SQL = (
    "WITH " + _TEXT_NGRAMS.format(period="source", table="documents") + ", " + _scored("ngram_counts", fg="period = 'src0'") + " SELECT * FROM scores"
)
DUPLICATE_PASSAGES_SQL = """SELECT min(passage_id) AS keep_id, count(*) AS copies,
       list_sort(list(passage_id))[2:] AS ids, list_sort(list(DISTINCT decade) FILTER (WHERE decade IS NOT NULL)) AS decades
FROM passages WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*')
GROUP BY text HAVING count(*) >= 2"""
