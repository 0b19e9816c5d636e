"""Run reference SQL in DuckDB over Parquet tables and compare rows with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (2, "nan") if math.isnan(v) else (3, f"{v:.9g}")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (3, f"{float(v):.9g}") if abs(v) > 2 ** 53 else (3, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def same_rows(spark_rows, duck_rows_) -> tuple[bool, str]:
    a = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in duck_rows_)
    if a == b:
        return True, ""
    sb, sa = set(b), set(a)
    return False, (f"{len(a)} vs {len(b)} rows; spark only {[r for r in a if r not in sb][:3]}; "
                   f"sql only {[r for r in b if r not in sa][:3]}")
