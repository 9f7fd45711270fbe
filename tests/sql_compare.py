"""Compare a Spark DataFrame with the result of SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["catalog_records", "catalog_exports", "games_current", "inbox_lines", "load_runs"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    names, expected = duckdb_rows(folder, sql)
    columns = columns or names
    got = spark_df.select(*columns).collect()
    idx = [names.index(c) for c in columns]
    exp = Counter(tuple(_norm(r[i]) for i in idx) for r in expected)
    act = Counter(tuple(_norm(x) for x in r) for r in got)
    missing = exp - act
    extra = act - exp
    assert not missing and not extra, (
        f"{len(missing)} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{len(extra)} rows only in Spark, e.g. {list(extra)[:3]}")
