"""Compare a Spark result with a DuckDB run of its reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from basketlens.operators.sql import reference_sql
from basketlens.sources.tables import RAW_TABLES


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:  # DuckDB's dates arrive as times of day 0
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if hasattr(v, "is_finite") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _same(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(spark_df, root: str, name: str, sql: str | None = None, rel=1e-9) -> None:
    """Assert the Spark DataFrame equals the reference SQL result as a multiset of rows."""
    expected = duckdb_result(root, sql or reference_sql(name))
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = spark_df.toPandas()
    g = sorted(_rows(got, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(g) == len(e), f"{name}: {len(g)} rows, expected {len(e)}"
    for gr, er in zip(g, e):
        assert all(_same(x, y, rel) for x, y in zip(gr, er)), f"{name}: {gr} != {er}"
