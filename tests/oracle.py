"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "raw_titles", "holdout_titles", "legacy_titles", "web_pages", "poster_store",
    "critic_ratings", "api_responses", "entity_dump", "user_ratings",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("arr", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] in ("arr", "row") and b[0] == a[0]:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((x[0], round(x[1], 6)) if x[0] == "num" else x for x in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    """Same columns, same number of rows and the same multiset of values."""
    cols, drows = duckdb_rows(sql, tables_dir)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    srows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=repr)
    drows = sorted((tuple(_norm(v) for v in r) for r in drows), key=repr)
    srows.sort(key=lambda r: repr(_key(r)))
    drows.sort(key=lambda r: repr(_key(r)))
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
