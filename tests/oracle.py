"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("accounts", "addresses", "subscriptions", "usages", "cities", "countries",
          "products", "census", "reviews", "signals")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    return v


def rows_of(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of(df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
