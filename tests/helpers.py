"""Comparison helpers: Spark results against DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ("points", "label_fixes", "pending_points", "datasets", "run_configs", "models")


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def rows_of(records, columns, digits=9):
    return sorted((tuple(norm(r[c], digits) for c in columns) for r in records), key=repr)


def spark_rows(df, digits=9):
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols, digits), cols


def duck_rows(con, sql, columns, digits=9):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns, digits)
