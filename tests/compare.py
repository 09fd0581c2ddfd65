"""Run reference SQL in DuckDB over the raw tables and compare with Spark."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run in DuckDB over the table set, as plain Python values."""
    con = _connect(data_dir)
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return _connect(data_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-6) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                    continue
                if abs(float(u) - float(v)) > tol * max(1.0, abs(float(v))):
                    return False, f"{x} vs {y}"
            elif str(u) != str(v) if not (u is None and v is None) else False:
                return False, f"{x} vs {y}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(spark_df, data_dir: str, sql: str, tol: float = 1e-6):
    expected = duckdb_rows(data_dir, sql)
    got = spark_rows(spark_df)
    ok, why = same_rows(got, expected, tol)
    assert ok, why
