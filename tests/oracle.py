"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("clickstream_raw", "click_messages", "customers_raw", "signup_feed")


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(value, int):
        return float(value)
    return value


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same(spark_df, sql: str, root: str, ordered: bool = False):
    """Spark rows equal DuckDB rows (as multisets, or in order if ``ordered``)."""
    columns, expected = duckdb_rows(sql, root)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    actual = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in actual]
        want = [tuple(_norm(v) for v in r) for r in expected]
        assert got == want
        return
    got, want = normalized(actual), normalized(expected)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
