"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, base: str, sql: str):
    cols, expected = duck(base, sql)
    got = rows_of(df)
    exp = [tuple(_norm(x) for x in r) for r in expected]
    assert len(df.columns) == len(cols), (df.columns, cols)
    key = lambda r: repr(r)
    got_s, exp_s = sorted(got, key=key), sorted(exp, key=key)
    if got_s != exp_s:
        missing = [r for r in exp_s if r not in got_s][:5]
        extra = [r for r in got_s if r not in exp_s][:5]
        raise AssertionError(f"{len(got_s)} rows vs {len(exp_s)} expected; missing {missing}; extra {extra}")
