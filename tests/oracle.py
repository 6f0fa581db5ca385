"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "unigram_lines", "bigram_lines", "feature_lines", "total_lines", "passages",
    "stop_terms", "phrase_judgments", "documents",
)


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").to_pydatetime().replace(tzinfo=None) if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime

        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-15) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, float_cols=()) -> None:
    """Same multiset of rows; float columns within tolerance, matched on the other columns."""
    cols = list(spark_df.columns)
    got_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp_rows = [tuple(_norm(v) for v in row) for row in expected[cols].itertuples(index=False, name=None)]
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows, expected {len(exp_rows)}"
    key_idx = [i for i, c in enumerate(cols) if c not in float_cols]

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in key_idx))

    got_rows.sort(key=sort_key)
    exp_rows.sort(key=sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row {g} != {e}"
