"""Versioned cells: puts, newest values, lookups, scans, wide view and day-by-day merges."""

from __future__ import annotations

import pytest

from batchlens.plans import cells as C
from oracle import assert_same_rows

# Made-up cell puts for the test, including a retried put and an empty value.
PUTS = [
    ("mira", "info", "age", "41", 1),
    ("mira", "info", "age", "42", 2),
    ("mira", "info", "age", "42", 2),
    ("ana", "info", "age", "31", 1),
    ("bo", "info", "city", "lima", 1),
    ("bo", "info", "nick", "", 5),
]


@pytest.fixture()
def puts(spark):
    return spark.createDataFrame(PUTS, C.CELL_SCHEMA)


def test_second_put_hides_first_and_retries_store_once(spark, puts, out_dir):
    table = f"{out_dir}/cells"
    C.put_cells(puts, table)
    C.put_cells(puts, table)
    stored = C.read_cells(spark, table)
    assert stored.count() == 5
    assert stored.where("qualifier = 'nick'").first().value == ""
    latest = {(r.row_key, r.qualifier): r.value for r in C.latest_cells(stored).collect()}
    assert latest[("mira", "age")] == "42"


def test_lookup_and_scan(spark, puts):
    keys = spark.createDataFrame([("mira",), ("bo",), ("zed",)], "row_key string")
    got = {r.row_key: r.value for r in C.lookup_cells(puts, keys, "info", "age").collect()}
    assert got == {"mira": "42", "bo": None, "zed": None}
    assert [tuple(r) for r in C.scan_column(puts, "info", "age").collect()] == [("ana", "31"), ("mira", "42")]


def test_older_batch_never_overwrites(spark, puts):
    newer = C.merge_into_state(None, puts)
    older = spark.createDataFrame([("mira", "info", "age", "20", 0)], C.CELL_SCHEMA)
    merged = C.merge_into_state(newer, older)
    assert merged.where("row_key = 'mira'").first().value == "42"
    again = C.merge_into_state(merged, puts)
    assert sorted(again.collect()) == sorted(merged.collect())


QUERIES = [
    (C.cell_put, C.CELL_PUT_SQL),
    (C.cell_latest, C.CELL_LATEST_SQL),
    (C.cell_lookup, C.CELL_LOOKUP_SQL),
    (C.cell_column_scan, C.CELL_COLUMN_SCAN_SQL),
    (C.cell_family_wide_view, C.CELL_FAMILY_WIDE_VIEW_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)
