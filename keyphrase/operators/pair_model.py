"""A bigram language model with a sound probability for every word pair, rare and unseen ones included.

Interpolated Kneser-Ney smoothing: each counted pair gives up a fixed discount, which goes to all words
in proportion to the number of different words they follow, not to how often they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyphrase.plans.common import materialise

PAIR_MODEL_SQL = """
WITH parts AS (
  SELECT string_split(line, chr(9)) AS f FROM unigram_lines UNION ALL SELECT string_split(line, chr(9)) FROM bigram_lines
), rows AS (
  SELECT string_split(f[1], ' ') AS w, TRY_CAST(f[3] AS BIGINT) AS n FROM parts
  WHERE len(f) > 2 AND regexp_full_match(f[3], '[0-9]{1,19}') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
), pairs AS (
  SELECT w[1] AS x, w[2] AS y, sum(n)::DOUBLE AS c FROM rows WHERE len(w) = 2 AND w[1] != '' AND w[2] != '' GROUP BY ALL HAVING sum(n) > 0
), s AS (
  SELECT count(*)::DOUBLE AS b, CASE WHEN count(*) FILTER (c = 1) = 0 THEN 0
    ELSE count(*) FILTER (c = 1) / (count(*) FILTER (c = 1) + 2.0 * count(*) FILTER (c = 2)) END AS d FROM pairs
), ends AS (SELECT y AS word, count(*) AS e FROM pairs GROUP BY 1),
starts AS (SELECT x AS word, count(*) AS f, sum(c) AS c FROM pairs GROUP BY 1),
words AS (
  SELECT '' AS context, word, coalesce(e, 0) / b AS prob, CASE WHEN f IS NULL THEN 1 ELSE d * f / c END AS backoff
  FROM ends FULL JOIN starts USING (word) CROSS JOIN s
)
SELECT * FROM words UNION ALL
SELECT x, y, (p.c - d) / q.c + v.backoff * w.prob, NULL
FROM pairs p JOIN starts q ON x = q.word JOIN words v ON x = v.word JOIN words w ON y = w.word CROSS JOIN s
"""


def pair_model(rows: DataFrame) -> DataFrame:
    """``context, word, prob, backoff`` from count rows ``phrase, n``.

    Rows of one word have an empty context; ``prob`` is then the word's share of different pairs and
    ``backoff`` the weight that unseen pairs starting with it have. Rows of a pair have the first word as
    context and a null ``backoff``. An unseen pair has the first word's backoff times the second's prob.
    Phrases that are not two words joined by one space are left out, and so are pairs never counted.
    """
    pieces = F.split("phrase", " ", -1)
    proper = (F.size(pieces) == 2) & (pieces[0] != "") & (pieces[1] != "")
    sums = rows.filter(proper).groupBy("phrase").agg(F.sum("n").alias("c")).filter("c > 0")
    pairs = materialise(sums.select(pieces[0].alias("x"), pieces[1].alias("y"), "c"), "pair_model")
    total, once, twice = pairs.agg(F.count(F.lit(1)), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    discount = once / (once + 2 * twice) if once else 0.0
    ends = pairs.groupBy(F.col("y").alias("word")).agg(F.count(F.lit(1)).alias("pairs_before"))
    starts = pairs.groupBy(F.col("x").alias("word")).agg(F.count(F.lit(1)).alias("pairs_after"), F.sum("c").alias("all_after"))
    words = materialise(ends.join(starts, "word", "full").select(
        "word",
        (F.coalesce("pairs_before", F.lit(0)) / F.lit(max(total, 1))).alias("prob"),
        F.coalesce(F.lit(discount) * F.col("pairs_after") / F.col("all_after"), F.lit(1.0)).alias("backoff"),
        "all_after",
    ), "pair_model_words")
    first = words.select(F.col("word").alias("x"), "backoff", "all_after")
    second = words.select(F.col("word").alias("y"), "prob")
    seen = pairs.join(first, "x").join(second, "y").select(
        F.col("x").alias("context"),
        F.col("y").alias("word"),
        ((F.col("c") - F.lit(discount)) / F.col("all_after") + F.col("backoff") * F.col("prob")).alias("prob"),
        F.lit(None).cast("double").alias("backoff"),
    )
    return words.select(F.lit("").alias("context"), "word", "prob", "backoff").unionByName(seen)
