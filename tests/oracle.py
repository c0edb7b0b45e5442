"""Comparing Spark results with DuckDB reference SQL as order-insensitive row multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = [
    "transit_lines", "traffic_lines", "term_lines", "prose_lines", "lexicon", "rect_lines",
    "purchases", "catalog", "test_items", "outfit_lines", "cell_puts",
]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (int, decimal.Decimal)) and not isinstance(value, bool):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (datetime.date, str)):
        return value
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: repr(r))


def duck_rows(root: str, sql: str) -> list[tuple]:
    with duck_connection(root) as con:
        return normalized(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return normalized(df.collect())


def assert_same_rows(df, root: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g!r} vs reference {w!r}"
