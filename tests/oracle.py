"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("movies", "ratings", "personal_ratings", "works", "corpus_lines", "rating_upload_lines")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (2, str(v))
        return (3, float(f"{v:.{digits}g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x, digits) for x in v))
    if isinstance(v, bool):
        return (6, int(v))
    if isinstance(v, int):
        return (3, float(v)) if abs(v) < 2**53 else (7, v)
    return (8, str(v))


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql):
    return con.execute(sql).fetchall()


def same_rows(spark_rows, duck_rows, digits: int = 10):
    a = sorted(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; duckdb only {only_b}"


def assert_matches(df, con, sql, digits: int = 10):
    ok, msg = same_rows(rows_of_spark(df), rows_of_duck(con, sql), digits)
    assert ok, msg
