"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits=9):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=9):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r)


def assert_same(df, con, sql, ordered=False, digits=9):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
