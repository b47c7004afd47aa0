"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("portfolio", "profiles", "transcript", "event_feed")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (columns in Spark's order), else a report."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    missing = [c for c in got_cols if c not in cols]
    if missing:
        return f"oracle lacks columns {missing}; oracle has {cols}"
    order = [cols.index(c) for c in got_cols]
    expected = [tuple(r[i] for i in order) for r in expected]
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalize(got), normalize(expected)
    if a == b:
        return None
    extra = list((a - b).items())[:limit]
    lack = list((b - a).items())[:limit]
    return (f"spark {sum(a.values())} rows, oracle {sum(b.values())} rows\n"
            f"only in spark: {extra}\nonly in oracle: {lack}")
