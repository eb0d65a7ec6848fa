"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, max_report: int = 5):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got == want:
        return
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:max_report]
    missing = [r for r in want if r not in gs][:max_report]
    raise AssertionError(
        f"rows differ: spark {len(got)} vs sql {len(want)}; "
        f"only in spark {extra}; only in sql {missing}")
