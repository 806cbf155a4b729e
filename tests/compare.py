"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb

from logpulse.plans import counts, dashboard, export, journeys, live, quality, records, replay, store_jobs, streams, synth, traffic, visitors, visits

JOB_MODULES = (counts, dashboard, export, quality, records, replay, store_jobs, streams, synth, traffic, visitors, visits, live, journeys)


def job(name: str):
    """The library job of a query name."""
    for mod in JOB_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
            return fn
    raise KeyError(name)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, folder: str, sql: str):
    """Return (spark-only rows, duckdb-only rows) as Counters."""
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.select(*cols).collect()
    a, b = rows_multiset(got), rows_multiset(expected)
    return a - b, b - a
