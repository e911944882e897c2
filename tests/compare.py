"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LAKE_TABLES = ("geo_events", "event_delta", "event_clients", "geo_cities", "city_changes")


def duck(lake_dir: str):
    con = duckdb.connect()
    for t in LAKE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{lake_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return "|".join("" if x is None else str(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, "") if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_df, con, sql: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    rel = con.sql(sql)
    cols = rel.columns
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    if len(want) != len(got):
        return f"row count: spark {len(got)} vs duckdb {len(want)}"
    want.sort(key=_key)
    got.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            return f"first difference: spark {g} vs duckdb {w}"
    return None
