"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from erpmeld.columns import EXTRACT_SCHEMAS

SIGNIFICANT = 9


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per extract table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*EXTRACT_SCHEMAS, "mbewh", "afpo_elikz"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{SIGNIFICANT}g}")
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    try:
        import decimal

        if isinstance(value, decimal.Decimal):
            return _norm(float(value))
    except ImportError:
        pass
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(df, con, sql: str, columns_match: bool = True) -> None:
    got = normalize(spark_rows(df))
    rel = con.sql(sql)
    if columns_match:
        assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    want = normalize(rel.fetchall())
    if got != want:
        extra = got - want
        missing = want - got
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}; "
            f"only in spark {sum(extra.values())}: {list(extra)[:3]}; "
            f"only in duckdb {sum(missing.values())}: {list(missing)[:3]}"
        )
