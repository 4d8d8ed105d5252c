"""Helpers for comparing Spark results with plain-Python or DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def bag(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return bag(tuple(r[c] for c in columns) for r in df.collect())


def duckdb_rows(folder: str, sql: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, bag(rel.fetchall())
