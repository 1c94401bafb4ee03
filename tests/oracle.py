"""Compare a Spark job's rows with DuckDB running the job's expected-result SQL."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from turnstile.schema import LOG_ARCHIVE, PRICE_CHANGES, RAW_TABLES, REVIEW_CHANGES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with every raw table of ``root`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*RAW_TABLES, *(t.name for t in (REVIEW_CHANGES, PRICE_CHANGES, LOG_ARCHIVE))]:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return Decimal(repr(value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        sql_rows = sorted(sql_rows, key=_key)
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    for a, b in zip(spark_rows, sql_rows):
        assert a == b, (a, b)


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> None:
    con = duck(root)
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), ordered)


__all__ = ["duck", "assert_matches_sql", "assert_same_rows", "rows_of_spark", "rows_of_sql", "dt"]
