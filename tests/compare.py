"""Helpers to compare Spark results with DuckDB statements over the same exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = ("user_sessions", "event_logs", "support_tickets", "moderation_queue", "user_recommendations")


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def normalise(v):
    """A comparable, hashable form of a result value."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(normalise(x) for x in v)
    if isinstance(v, list):
        return tuple(normalise(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(normalise(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(normalise(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> str:
    """Empty when equal; otherwise a short description of the first differences."""
    a, b = (spark_rows, duck_rows) if ordered else (sorted(spark_rows, key=_key), sorted(duck_rows, key=_key))
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
