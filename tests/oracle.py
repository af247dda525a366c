"""Compare a DataFrame with DuckDB SQL over views named like the tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same(df, folder: str, sql: str) -> None:
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(duck(folder).execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, DuckDB gives {len(want)}"
    assert got == want
