"""Incremental jobs: final results equal the batch jobs; restarts and replays count once."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from batchlens.plans import cells as C
from batchlens.plans import traffic as R
from batchlens.plans import transit as T
from batchlens.plans import words as Wd
from batchlens.streaming import incremental as I
from batchlens.streaming import jobs as J
from oracle import assert_same_rows


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_transit_stream_equals_batch(spark, sf):
    assert_same_rows(J.transit_class_day_count_stream(spark, sf), sf, T.ALL_CLASS_DAY_COUNT_SQL)


def test_traffic_stream_equals_batch(spark, sf):
    got = J.traffic_totals_stream(spark, sf)
    assert_same_rows(got, sf, R.SUBSCRIBER_TOTALS_SQL)


def test_word_stream_equals_batch(spark, odd):
    _same(J.word_count_stream(spark, odd), Wd.chinese_word_count(spark, odd))


def test_purchase_stream_equals_batch(spark, sf):
    assert_same_rows(J.purchase_item_day_counts_stream(spark, sf), sf, J.PURCHASE_ITEM_DAY_COUNTS_SQL)


def test_cell_stream_equals_batch(spark, sf):
    assert_same_rows(J.cell_latest_stream(spark, sf), sf, C.CELL_LATEST_SQL)


@pytest.fixture()
def arriving(odd, out_dir):
    """transit_lines of the odd-rows copy cut into three files by seq, to arrive one by one."""
    table = pq.read_table(f"{odd}/transit_lines.parquet").sort_by("seq")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    pieces = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    folder = f"{out_dir}/in/transit_lines.parquet"
    os.makedirs(folder)
    return folder, pieces


def test_restart_neither_loses_nor_double_counts(spark, odd, out_dir, arriving):
    folder, pieces = arriving
    run = lambda: J.transit_class_day_count_stream(spark, f"{out_dir}/in", max_files=1, state=f"{out_dir}/state")
    for i in range(2):
        pq.write_table(pieces[i], f"{folder}/part-{i}.parquet")
    early = run().agg({"n": "sum"}).first()[0]
    pq.write_table(pieces[2], f"{folder}/part-2.parquet")
    assert run().agg({"n": "sum"}).first()[0] > early
    assert_same_rows(run(), odd, T.ALL_CLASS_DAY_COUNT_SQL)
    rejects = spark.read.parquet(f"{out_dir}/state/quarantine")
    assert rejects.count() == T.parse_swipes(spark.read.parquet(f"{odd}/transit_lines.parquet")).rejects.count()


def test_batch_that_never_finished_counts_once(spark, odd, out_dir, arriving):
    """Without the note that the last batch is done, the stream must run it again."""
    folder, pieces = arriving
    run = lambda: J.transit_class_day_count_stream(spark, f"{out_dir}/in", max_files=1, state=f"{out_dir}/state")
    for i, piece in enumerate(pieces):
        pq.write_table(piece, f"{folder}/part-{i}.parquet")
    run()
    for name in ("2", ".2.crc"):
        os.remove(f"{out_dir}/state/current/commits/{name}")
    assert_same_rows(run(), odd, T.ALL_CLASS_DAY_COUNT_SQL)


def test_current_table_is_read_without_the_job(spark, odd, out_dir, arriving):
    folder, pieces = arriving
    for i, piece in enumerate(pieces):
        pq.write_table(piece, f"{folder}/part-{i}.parquet")
        got = J.transit_class_day_count_stream(spark, f"{out_dir}/in", state=f"{out_dir}/state")
        plain = spark.read.format("statestore").load(f"{out_dir}/state/current").select("key.class_tag", "key.day_key", "value.count")
        _same(plain, got)
        _same(I.read_current(spark, f"{out_dir}/state/current", got.schema, 2), got)
    assert_same_rows(got, odd, T.ALL_CLASS_DAY_COUNT_SQL)


def test_older_puts_change_no_newer_cell(spark, odd, out_dir):
    puts = pq.read_table(f"{odd}/cell_puts.parquet").sort_by([("version", "descending")])
    folder = f"{out_dir}/in/cell_puts.parquet"
    os.makedirs(folder)
    for i in range(2):
        pq.write_table(puts.slice(i * puts.num_rows // 2, puts.num_rows // 2 + 1), f"{folder}/part-{i}.parquet")
        got = J.cell_latest_stream(spark, f"{out_dir}/in", state=f"{out_dir}/state")
    assert_same_rows(got, odd, C.CELL_LATEST_SQL)
