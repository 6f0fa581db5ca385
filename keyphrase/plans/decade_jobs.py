"""Jobs that follow phrases through the decades, over the raw count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.functions.words import is_bigram
from keyphrase.operators import decades as D
from keyphrase.operators.counts import drop_stop_phrases
from keyphrase.operators.foregrounds import decade_labels, foreground_counts
from keyphrase.plans.common import materialise, parsed_rows

COMPARE_DECADES_SQL = """
WITH parts AS (
  SELECT string_split(line, chr(9)) AS f FROM unigram_lines
  UNION ALL SELECT string_split(line, chr(9)) FROM bigram_lines
), n AS (
  SELECT f[1] AS phrase, f[2] AS d, sum(TRY_CAST(f[3] AS BIGINT)) AS n FROM parts
  WHERE regexp_full_match(f[3], '[0-9]{1,19}') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND contains(f[1], ' ')
    AND regexp_full_match(f[2], '(1[89][0-9]|200)0')
    AND NOT list_has_any(string_split(f[1], ' '),
      ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for'])
  GROUP BY ALL
), decades AS (SELECT CAST(1800 + 10 * r AS VARCHAR) AS d FROM range(21) t(r)),
phrases AS (SELECT DISTINCT phrase FROM n),
p AS (
  SELECT phrase, d, c / sum(c) OVER (PARTITION BY d) AS p
  FROM (SELECT phrase, d, coalesce(n, 0)::DOUBLE + 1 AS c FROM phrases CROSS JOIN decades LEFT JOIN n USING (phrase, d))
)
SELECT f.d AS foreground, b.d AS background, sum(f.p * (ln(f.p) - ln(b.p))) AS divergence
FROM p f JOIN p b ON f.phrase = b.phrase AND f.d != b.d GROUP BY ALL
"""

PHRASE_LIFESPANS_SQL = COMPARE_DECADES_SQL[: COMPARE_DECADES_SQL.index(", decades AS")] + """
, shares AS (SELECT *, n / sum(n) OVER (PARTITION BY d) AS share FROM n)
SELECT phrase, min(d) AS first_decade, max(d) AS last_decade, count(*)::INT AS decades,
  first(d ORDER BY share DESC, d) AS peak_decade, max(share) AS peak_share
FROM shares WHERE n > 0 GROUP BY phrase
"""


def _bigram_decade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = decade_labels()
    rows = drop_stop_phrases(parsed_rows(spark, tables_dir)).filter(is_bigram("phrase") & F.col("period").isin(labels))
    return foreground_counts(rows, labels)


def compare_decades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the phrase use of each decade departs from that of every other decade."""
    return D.period_divergence(_bigram_decade_counts(spark, tables_dir), decade_labels())


def phrase_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decades in which every bigram first appeared, was most popular and was last used."""
    counts = materialise(_bigram_decade_counts(spark, tables_dir), "phrase_lifespans")
    return D.phrase_lifespans(counts, decade_labels())
