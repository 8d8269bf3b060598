"""Helpers to compare a Spark query with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["feed_pages", "raw_events", "habits", "habits_logs", "monthly_progress", "monthly_report", "recipients",
          "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        if math.isinf(v):
            return ("num", "inf" if v > 0 else "-inf")
        return ("num", format(decimal.Decimal(repr(round(v, 9))).normalize(), "f"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(v))
    if v is None:
        return ("null", "")
    return (type(v).__name__, v)


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"
