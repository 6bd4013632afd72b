"""Helpers that run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["tweets", "stream_messages", "search_pages", "post_archives", "intraday_responses",
          "bar_day_files", "quote_pages", "nse_bar_day_files", "quote_logs", "entities", "lexicon", "dictionary"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value + 0.0, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tolist"):
        return norm(value.tolist())
    return value


def rows_of_duck(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(norm(rec[c]) for c in columns))
    return out


def rows_of_spark(df, columns: list[str]):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_bag(actual, expected, label=""):
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\n  unexpected: {extra}\n  missing: {missing}")
