"""Compare a Spark job with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("search_log", "test_log", "ranker_scores")


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (datetime.date, pd.Timestamp)) or isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    try:
        fa, fb = float(a), float(b)
    except (TypeError, ValueError):
        return str(a) == str(b)
    return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)


def assert_matches(
    spark_df, base_dir: str, sql: str, key: list[str], rel: float = 1e-7, abs_tol: float = 1e-9
) -> int:
    """Assert equal rows (by key) and values; returns the number of rows compared."""
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if key:
        got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        want = want.sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in got.columns:
        ga, wa = got[c].tolist(), want[c].tolist()
        for i, (x, y) in enumerate(zip(ga, wa)):
            if not _same(x, y, rel, abs_tol):
                bad.append((c, i, x, y))
                break
    assert not bad, f"mismatches: {bad[:5]}"
    return len(got)
