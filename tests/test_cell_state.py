"""The table of current cells: merges rewrite few buckets, fetches read few rows."""

from __future__ import annotations

import pytest

from batchlens.plans import cells as C
from batchlens.plans import cell_state as S
from oracle import assert_same_rows


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_merge_rewrites_only_touched_buckets(spark, sf, out_dir):
    state = S.CellState(spark, f"{out_dir}/state")
    puts = spark.read.parquet(f"{sf}/cell_puts.parquet")
    assert len(state.merge(puts)) == S.BUCKETS
    before = dict(state.places)
    # Made-up puts of one account: a newer value, an older one and a new cell.
    change = spark.createDataFrame(
        [("acct-000000001", "info", "age", "77", 1 << 60), ("acct-000000001", "info", "city", "oslo", 0), ("acct-000000001", "info", "new", "", 5)], C.CELL_SCHEMA
    )
    (bucket,) = state.merge(change)
    assert [b for b in before if before[b] != state.places[b]] == [bucket]
    want = rows(C.latest_cells(puts.unionByName(change)))
    assert rows(state.read()) == want
    state.merge(change)
    state.merge(puts)
    assert rows(state.read()) == want == rows(S.CellState(spark, f"{out_dir}/state").read())


def test_fetch_sees_later_puts_and_reads_few_rows(spark, sf, out_dir):
    table, keys = f"{out_dir}/table", ["acct-000000003", "acct-000000003", "acct-none", "ACCT-000000003", ""]
    first = rows(S.cell_get_by_key(spark, sf, keys, table))
    assert {r[0] for r in first} == {"acct-000000003"}
    put = ("acct-none", "info", "nick", "", 1)  # made up
    S.CellState(spark, table, buckets=3).merge(spark.createDataFrame([put], C.CELL_SCHEMA))
    fetched = S.cell_get_by_key(spark, sf, keys, table)
    assert rows(fetched) == sorted([*first, put])
    state = S.CellState(spark, table)
    assert len(fetched.inputFiles()) <= 4 < len(state.places) == S.BUCKETS
    assert "PushedFilters: [Or(Or(" in fetched._jdf.queryExecution().toString()
    assert state.get([]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_get_by_key_matches_reference_sql(spark, data_root, folder):
    assert_same_rows(S.cell_get_by_key(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", S.CELL_GET_BY_KEY_SQL)


def test_day_by_day_merge_ends_at_latest(spark, data_root):
    small = f"{data_root}/sf0.001"
    assert_same_rows(S.cell_upsert_merge(spark, small), small, C.CELL_LATEST_SQL)
