"""Run reference SQL in DuckDB over the test tables and compare results with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("order_log", "tier_log", "placed_orders", "tier_updates", "customer_roster", "surge_orders",
          "surge_tiers")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                // dt.timedelta(microseconds=1))
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def compare(df, con, sql: str) -> tuple[Counter, Counter]:
    """(rows only Spark has, rows only the SQL has), as multisets."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    return got - want, want - got
