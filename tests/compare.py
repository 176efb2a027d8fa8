"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == v.microsecond == 0:
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """The Spark DataFrame and the DuckDB query give the same columns and rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual.sort(key=_key)
        expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)


def with_period(sql: str, start: str, end: str) -> str:
    """The SQL with its default period replaced by [start, end]."""
    from promolens.plans.sql_text import DEFAULT_PERIOD_CTE

    fixed = f"""
period AS (
  SELECT DATE '{start}' AS cur_start, DATE '{end}' AS cur_end,
    DATE '{start}' - (DATE '{end}' - DATE '{start}' + 1)::INTEGER AS prev_start, DATE '{start}' - 1 AS prev_end
)"""
    assert DEFAULT_PERIOD_CTE in sql
    return sql.replace(DEFAULT_PERIOD_CTE, fixed)
