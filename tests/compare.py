"""Helpers: run DuckDB SQL over a folder of tables and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_query(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_bags_equal(actual_rows, expected_rows, label=""):
    a = Counter(tuple(_norm(x) for x in r) for r in actual_rows)
    e = Counter(tuple(_norm(x) for x in r) for r in expected_rows)
    missing = e - a
    surplus = a - e
    assert not missing and not surplus, (
        f"{label}: {sum(missing.values())} missing, {sum(surplus.values())} surplus; "
        f"missing e.g. {list(missing)[:5]} surplus e.g. {list(surplus)[:5]}")


def assert_matches_sql(df, folder, sql, label=""):
    cols, rows = duck_query(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_bags_equal(df.collect(), rows, label)
