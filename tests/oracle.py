"""Comparing a job's result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["incidents", "incident_revisions", "boundaries", "runs", "run_history"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, name: str = ""):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(want)} expected; "
            f"only in job: {only_got}; only in SQL: {only_want}")
