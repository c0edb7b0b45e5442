"""Weighted-term totals and ranking."""

from __future__ import annotations

import glob

import pytest

from batchlens.plans import terms as W
from oracle import assert_same_rows

# Made-up term lines for the test, including deliberately broken ones.
LINES = ["a;3", "new york;5", "a;4", "b;5", "big;2147483647", "big;1", "A;1", "a ;2",
         "x;2147483648", "y; 7", "z;3.5", "noweight", ";9", "w;-4;extra", "v;+2", "u;"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "seq bigint, line string")


def test_parse_rules(lines):
    parsed = W.parse_terms(lines)
    assert sorted(r.seq for r in parsed.rejects.collect()) == [8, 9, 10, 11, 15]
    got = {r.seq: (r.term, r.weight) for r in parsed.rows.collect()}
    assert got[12] == ("", 9) and got[13] == ("w", -4) and got[14] == ("v", 2) and got[7] == ("a ", 2)


def test_ranking_keeps_terms_whole_and_wide(lines):
    ranked = [tuple(r) for r in W.rank_terms(W.totals_of(W.parse_terms(lines).rows)).orderBy("rank").collect()]
    assert ranked[:4] == [("big", 2147483648, 1), ("", 9, 2), ("a", 7, 3), ("b", 5, 4)]
    assert ranked[4] == ("new york", 5, 5)
    assert [r[2] for r in ranked] == list(range(1, len(ranked) + 1))


QUERIES = [
    (W.term_parse, W.PARSED_TERMS_SQL),
    (W.term_totals, W.TERM_TOTALS_SQL),
    (W.term_weight_ranking, W.TERM_RANKING_SQL),
    (W.term_top_k, W.TERM_TOP_K_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_written_ranking_in_rank_order(spark, sf, out_dir):
    W.write_term_weight_ranking(spark, sf, f"{out_dir}/r", f"{out_dir}/q")
    parts = sorted(glob.glob(f"{out_dir}/r/part-*"))
    lines = [ln for p in parts for ln in open(p, encoding="utf-8").read().split("\n")[:-1]]
    want = [f"{r.term}\t{r.total}" for r in W.term_weight_ranking(spark, sf).orderBy("rank").collect()]
    assert lines == want
    W.write_term_totals(spark, sf, f"{out_dir}/t")
    assert spark.read.text(f"{out_dir}/t").count() == len(want)
