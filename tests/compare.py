"""Helpers that compare a job's rows with DuckDB's result of its reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ("log_files", "skus", "market_prices", "watchlist")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 6)
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in r) for r in rows)


def diff(spark_df, tables_dir: str, sql: str, limit: int = 3) -> str | None:
    """None when the job and the SQL give the same multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_rows = [tuple(r) for r in spark_df.select(*cols).collect()] if cols == spark_df.columns \
        else [tuple(r[c] for c in cols) for r in spark_df.collect()]
    got, exp = multiset(got_rows), multiset(expected)
    if got == exp:
        return None
    extra = list((got - exp).items())[:limit]
    missing = list((exp - got).items())[:limit]
    return (f"columns {cols} vs {spark_df.columns}; {sum(got.values())} rows vs "
            f"{sum(exp.values())}; only in job: {extra}; only in SQL: {missing}")
