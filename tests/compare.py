"""Multiset comparison of a Spark result with a DuckDB result, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("articles", "crawl_runs", "postal_areas", "page_archive")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def rows_equal(spark_rows: list, duck_rows: list, rel: float = 1e-6) -> tuple:
    """(equal, message). Rows are compared sorted; floats with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None or not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=1e-9):
                    return False, f"first difference: {x} vs {y}"
            elif u != w:
                return False, f"first difference: {x} vs {y}"
    return True, f"{len(a)} rows equal"


def compare_job(spark, job, sql: str, root: str) -> tuple:
    con = duck(root)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    spark_rows = [tuple(r) for r in job(spark, root).select(*cols).collect()]
    return rows_equal(spark_rows, duck_rows)
