"""Run the plain-SQL statements in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ("invoice_lines", "export_lines", "scoring_requests", "run_dates")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _norm(df: pd.DataFrame, keys) -> pd.DataFrame:
    if keys:
        df = df.sort_values(list(keys), kind="mergesort")
    else:
        df = df.sort_values(list(df.columns), kind="mergesort")
    return df.reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, keys=None, rel=1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got, expected = _norm(got, keys), _norm(expected, keys)
    for col in got.columns:
        a, b = got[col], expected[col]
        if a.dtype.kind == "M" or b.dtype.kind == "M":
            a, b = pd.to_datetime(a), pd.to_datetime(b)
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a = a.astype(float)
            b = b.astype(float)
            both_null = a.isna() & b.isna()
            close = (a - b).abs() <= rel * (1 + b.abs())
            bad = ~(both_null | close)
            assert not bad.any(), (col, got[bad].head(), expected[bad].head())
        else:
            sa = a.astype(object).where(a.notna(), None).astype(str)
            sb = b.astype(object).where(b.notna(), None).astype(str)
            bad = sa != sb
            assert not bad.any(), (col, got[bad].head(), expected[bad].head())
