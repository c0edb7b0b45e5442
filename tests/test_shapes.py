"""Rectangles: classification, first-per-area and per-shape sorted output."""

from __future__ import annotations

import glob

import pytest

from batchlens.plans import shapes as S
from oracle import assert_same_rows

# Made-up rectangle lines for the test, including deliberately broken ones.
LINES = ["3 3", "2 6", "1 1", "4 3", "1 9", "2 1", "3 3", "50000 50000", "2  3", "x 3", "4", "", "0 -2", "5 5 7",
         "2147483648 1"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "seq bigint, line string")


def test_classify_and_reject(lines):
    parsed = S.parse_rectangles(lines)
    assert sorted(r.seq for r in parsed.rejects.collect()) == [8, 9, 10, 11, 14]
    big = parsed.rows.where("seq = 7").first()
    assert (big.area, big.shape) == (2_500_000_000, 0)
    assert parsed.rows.where("seq = 12").first().area == 0


def test_sort_and_distinct_on_hand_made_lines(lines):
    rows = S.parse_rectangles(lines).rows
    ordered = S.sort_by_shape(rows).orderBy("shape", "pos").collect()
    squares = [(r.length, r.width) for r in ordered if r.shape == 0]
    others = [(r.length, r.width) for r in ordered if r.shape == 1]
    assert squares == [(1, 1), (3, 3), (3, 3), (5, 5), (50000, 50000)]
    assert others == [(0, -2), (2, 1), (1, 9), (2, 6), (4, 3)]
    assert [r.pos for r in ordered if r.shape == 1] == [1, 2, 3, 4, 5]


QUERIES = [
    (S.rectangle_classify, S.CLASSIFIED_RECTANGLES_SQL),
    (S.rectangle_distinct_area, S.DISTINCT_AREA_SQL),
    (S.rectangle_sort_by_shape, S.SORT_BY_SHAPE_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_written_folders_per_shape(spark, sf, out_dir):
    S.write_rectangle_sort_by_shape(spark, sf, f"{out_dir}/r", f"{out_dir}/q")
    want = S.rectangle_sort_by_shape(spark, sf).orderBy("shape", "pos").collect()
    for shape in (0, 1):
        parts = sorted(glob.glob(f"{out_dir}/r/shape={shape}/part-*"))
        lines = [ln for p in parts for ln in open(p, encoding="utf-8").read().splitlines()]
        assert lines == [f"{r.length} {r.width}" for r in want if r.shape == shape]
