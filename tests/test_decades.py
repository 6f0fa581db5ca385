"""Phrases followed through the decades, against reference SQL and hand-made counts."""

import pytest

from keyphrase.operators.decades import period_divergence, phrase_lifespans
from keyphrase.plans import decade_jobs
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_result

COUNTS = "phrase string, fg array<bigint>"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decade_jobs_match_reference_sql(spark, scale):
    tables = sf_dir(scale)
    lives = duckdb_result(tables, decade_jobs.PHRASE_LIFESPANS_SQL)
    assert_same_rows(decade_jobs.phrase_lifespans(spark, tables), lives, ("peak_share",))
    gaps = duckdb_result(tables, decade_jobs.COMPARE_DECADES_SQL)
    assert_same_rows(decade_jobs.compare_decades(spark, tables), gaps, ("divergence",))


def test_lifespan_ties_and_unused_phrases(spark):
    counts = spark.createDataFrame([("a b", [0, 2, 2]), ("c d", [0, 2, 2]), ("e f", [0, 0, 0])], COUNTS)
    rows = {r.phrase: tuple(r)[1:] for r in phrase_lifespans(counts, ["1800", "1810", "1820"]).collect()}
    assert rows == {p: ("1810", "1820", 2, "1810", 0.5) for p in ("a b", "c d")}


def test_no_phrases(spark):
    empty = spark.createDataFrame([], COUNTS)
    assert phrase_lifespans(empty, ["1800", "1810"]).count() == 0
    assert {tuple(r) for r in period_divergence(empty, ["1800", "1810"]).collect()} == {("1800", "1810", None), ("1810", "1800", None)}
