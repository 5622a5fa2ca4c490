"""Compare a Spark DataFrame with a SQL statement run on DuckDB over the same
parquet tables, as multisets of rows, after normalising values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from wattwise.sources.tables import WAREHOUSE_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in WAREHOUSE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if abs(v) < 10**15 else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sortable(x):
    if isinstance(x, bool):
        return ("b", int(x))
    if isinstance(x, int):
        return ("n", x)
    if isinstance(x, float):
        return ("n", float(f"{x:.6g}") if not x.is_integer() else x)
    return ("s", str(x))


def _key(row):
    return tuple((x is None, _sortable(x) if x is not None else ("", 0)) for x in row)


def _same(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            try:
                if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                    return False
            except (TypeError, ValueError):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, label=""):
    got = spark_rows(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"{label}: {len(got)} rows from Spark, {len(want)} from SQL"
    for i, (a, b) in enumerate(zip(got, want)):
        assert _same(a, b), f"{label}: first differing row {i}: spark={a} sql={b}"
