"""Traffic totals: parsing on hand-made lines, reference SQL on the tables, sketch tolerances."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchlens.plans import traffic as R
from oracle import assert_same_rows

# Made-up traffic lines for the test, including deliberately broken ones.
LINES = [
    "1 u2 a b c d 1 2 100 200",
    "2 u10 a b c d 3 4 300 3000000000",
    "3 u2 a b c d 5 6 500 600 extra",
    "4 u3 a b  d 1 1 1 1",
    "5 u3 a b c d - 1 1 1",
    "6 u3 a b c d 1 1 1",
    "x u2 a b c d 0 0 0 0",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i, "f", t) for i, t in enumerate(LINES)], "seq bigint, src string, line string")


def test_parse_and_totals_on_hand_made_lines(lines):
    parsed = R.parse_traffic(lines)
    assert sorted(r.seq for r in parsed.rows.collect()) == [0, 1, 2, 3, 6]
    assert sorted(r.seq for r in parsed.rejects.collect()) == [4, 5]
    empty_host = parsed.rows.where("seq = 3").first()
    assert (empty_host.host, empty_host.category) == ("", "d")
    totals = [tuple(r) for r in R.subscriber_totals(parsed.rows).orderBy("subscriber").collect()]
    assert totals == [("u10", 3, 4, 300, 3000000000), ("u2", 6, 8, 600, 800), ("u3", 1, 1, 1, 1)]


QUERIES = [
    (R.traffic_parse, R.PARSED_TRAFFIC_SQL),
    (R.traffic_subscriber_totals, R.SUBSCRIBER_TOTALS_SQL),
    (R.traffic_top_subscribers, R.TOP_SUBSCRIBERS_SQL),
    (R.traffic_category_totals, R.CATEGORY_TOTALS_SQL),
    (R.traffic_daily_subscriber_totals, R.DAILY_SUBSCRIBER_TOTALS_SQL),
    (R.traffic_status_counts, R.STATUS_COUNTS_SQL),
    (R.traffic_sessions, R.SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_quantiles_within_rank_tolerance(spark, sf):
    rows = R.records(spark, sf).select("category", "down_bytes").collect()
    by_cat: dict[str, list[int]] = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append(r.down_bytes)
    got = {r.category: r for r in R.traffic_bytes_quantiles_approx(spark, sf).collect()}
    assert got.keys() == by_cat.keys()
    for cat, values in by_cat.items():
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[cat], name)
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_written_totals_in_subscriber_order(spark, sf, out_dir):
    R.write_traffic_subscriber_totals(spark, sf, f"{out_dir}/t", f"{out_dir}/q")
    import glob

    parts = sorted(glob.glob(f"{out_dir}/t/part-*"))
    lines = [ln for p in parts for ln in open(p, encoding="utf-8").read().splitlines()]
    subs = [ln.split("\t")[0] for ln in lines]
    assert subs == sorted(subs, key=lambda s: s.encode("utf-8"))
    assert all(len(ln.split("\t")) == 5 for ln in lines)
    want = R.traffic_subscriber_totals(spark, sf).count()
    assert len(lines) == want


def test_daily_totals_add_up_to_subscriber_totals(spark, sf):
    daily = R.traffic_daily_subscriber_totals(spark, sf).groupBy("subscriber").agg(F.sum("up_bytes").alias("u"))
    readable = R.records(spark, sf).where(F.col("epoch_ms").isNotNull()).groupBy("subscriber").agg(
        F.sum("up_bytes").alias("u")
    )
    assert sorted(daily.collect()) == sorted(readable.collect())


def test_session_ends_only_after_more_than_the_gap(spark):
    # Made-up records: a pause of exactly the gap, one a millisecond longer, and a late line that joins two sessions.
    rows = [("a", 5), ("a", 105), ("a", 206), ("b", 0), ("b", 150), ("b", 75), ("c", None)]
    records = spark.createDataFrame(rows, "subscriber string, epoch_ms long").selectExpr("*", "1L as up_bytes", "2L as down_bytes")
    got = sorted(tuple(r) for r in R.sessions(records, 100).collect())
    assert got == [("a", 5, 105, 2, 6), ("a", 206, 206, 1, 3), ("b", 0, 150, 3, 9)]
