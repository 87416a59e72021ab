"""Comparison of a Spark result with the same query run in DuckDB."""

import datetime as dt
import math

import duckdb

TABLES = ("quotes", "listings", "text_lines", "quote_feed")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _key(row):
    def one(v):
        if v is None:
            return (0, 0)
        if v == "NaN":
            return (2, 0)
        return (1, round(v, 6) if isinstance(v, float) else v)

    return tuple(one(v) for v in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected_columns, expected_rows, ordered=False):
    assert spark_df.columns == list(expected_columns), (spark_df.columns, expected_columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(same_value(a, b) for a, b in zip(g, w)), f"{g} != {w}"
