"""Comparing Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import math

import duckdb

DUMP_VIEWS = [
    "title_basics", "title_ratings", "title_crew", "title_principals",
    "name_basics", "title_episode", "title_akas", "staged_years",
]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in DUMP_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from DuckDB"
    for x, y in zip(a, b):
        assert x == y, f"{label}: {x} != {y}"
