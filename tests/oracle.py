"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in duck(tables_dir).execute(sql).fetchall()]


def key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_rows, oracle_rows, ordered: bool = False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=key)
        oracle_rows = sorted(oracle_rows, key=key)
    assert len(spark_rows) == len(oracle_rows), (len(spark_rows), len(oracle_rows))
    for a, b in zip(spark_rows, oracle_rows):
        assert a == b, (a, b)
