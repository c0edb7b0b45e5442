"""Swipe-line jobs: parsing rules on hand-made lines, then every query against reference SQL."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from batchlens.plans import transit as T
from batchlens.sources.tables import read_table
from oracle import assert_same_rows

# Made-up swipe lines for the test, including deliberately broken ones.
LINES = [
    "id,route,terminal,card,day,hour,fare,class",
    "r1,线路10,t1,c1,20150802,2015080207,x,1",
    "r2,线路10,t1,c1,20150801,2015080107,x,1",
    "r3,线路6,t2,c1,20150801,2015080108,x,1",
    "r4,线路6,t2,c1,20150802,2015080207,x,4",
    "r5,线路10,t3,c1,20150802,2015080217,x,4",
    "r6,线路6,t3,c1,009,2015080704,x,4",
    "r7,线路6,t3,c1,20150801,2015080107,x,04",
    "r8,short",
    "r9,a,b,c,oops,1,x,1",
    "r10,线路6,t3,c1,2015O801,2015080107,x,1",
    "r11,线路6,t3,c1,20150801,2015080107,x, 4,extra",
    "r2,线路10,t1,c1,20150801,2015080107,x,1",
]


@pytest.fixture()
def lines(spark):
    rows = [(i, "f.csv", line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "seq bigint, src string, line string")


def test_parse_separates_unreadable_lines(lines):
    parsed = T.parse_swipes(lines)
    assert sorted(r.seq for r in parsed.rows.collect()) == [1, 2, 3, 4, 5, 6, 7, 11, 12]
    rejects = {r.seq: r.reason for r in parsed.rejects.collect()}
    assert set(rejects) == {0, 8, 9, 10}
    assert rejects[8] == "fewer than 8 fields"
    six = parsed.rows.where("seq = 6").first()
    assert (six.day_key, six.class_tag) == (9, "4")
    assert parsed.rows.where("seq = 11").first().class_tag == " 4"


def test_strict_parse_fails_on_unreadable_line(lines):
    with pytest.raises(Exception, match="unreadable swipe line"):
        T.parse_swipes(lines, on_error="fail").rows.collect()


def test_class_counts_on_hand_made_lines(lines):
    parsed = T.parse_swipes(lines).rows
    got = [tuple(r) for r in T.class_day_counts(parsed, "4").collect()]
    assert got == [("4", 9, 1), ("4", 20150802, 2)]
    got1 = [tuple(r) for r in T.class_day_counts(parsed, "1").collect()]
    assert got1 == [("1", 20150801, 3), ("1", 20150802, 1)]


QUERIES = [
    (T.transit_parse, T.PARSED_SWIPES_SQL),
    (T.transit_class_filter, T.CLASS_FILTER_SQL),
    (T.transit_hour_suffix_filter, T.HOUR_SUFFIX_FILTER_SQL),
    (T.transit_class_day_count, T.CLASS_DAY_COUNT_SQL),
    (T.transit_first_line_per_day, T.FIRST_LINE_PER_DAY_SQL),
    (T.transit_hour07_count, T.HOUR07_COUNT_SQL),
    (T.transit_all_class_day_count, T.ALL_CLASS_DAY_COUNT_SQL),
    (T.transit_route_day_count, T.ROUTE_DAY_COUNT_SQL),
    (T.transit_hour_of_day_profile, T.HOUR_OF_DAY_PROFILE_SQL),
    (T.transit_peak_hour_per_route, T.PEAK_HOUR_PER_ROUTE_SQL),
    (T.transit_late_lines, T.LATE_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", QUERIES[:4], ids=[q.__name__ for q, _ in QUERIES[:4]])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_counts_sum_to_readable_lines(spark, sf):
    rows = T.swipes(spark, sf)
    total = rows.count()
    assert T.transit_all_class_day_count(spark, sf).agg(F.sum("n")).first()[0] == total
    assert T.transit_route_day_count(spark, sf).agg(F.sum("n")).first()[0] == total


def test_distinct_cards_within_tolerance(spark, sf):
    est = {(r.route, r.day_key): r.cards for r in T.transit_distinct_cards_approx(spark, sf).collect()}
    exact = {
        (r.route, r.day_key): r.c
        for r in T.swipes(spark, sf).groupBy("route", "day_key").agg(F.countDistinct("card").alias("c")).collect()
    }
    assert est.keys() == exact.keys()
    misses = sum(abs(est[k] - exact[k]) > 0.05 * exact[k] for k in exact)
    assert misses <= 0.05 * len(exact)


def test_written_day_counts_and_quarantine(spark, sf, out_dir):
    T.write_transit_class_day_count(spark, sf, f"{out_dir}/counts", f"{out_dir}/bad", tag="1")
    text = spark.read.text(f"{out_dir}/counts").collect()
    expected = T.transit_class_day_count(spark, sf).collect()
    written = [line.value for line in text]
    assert sorted(written) == sorted(f"{r.class_tag}\t{r.day_key}\t{r.n}" for r in expected)
    parts = sorted(glob.glob(f"{out_dir}/counts/part-*"))
    in_file_order = [ln for p in parts for ln in open(p, encoding="utf-8").read().splitlines()]
    days = [int(x.split("\t")[1]) for x in in_file_order]
    assert days == sorted(days)
    bad = spark.read.parquet(f"{out_dir}/bad")
    assert set(bad.columns) == {"seq", "src", "line", "reason"}
    total = read_table(spark, sf, "transit_lines").count()
    assert bad.count() + T.swipes(spark, sf).count() == total
    with pytest.raises(Exception):
        T.write_transit_class_day_count(spark, sf, f"{out_dir}/counts", f"{out_dir}/bad2", tag="1")
    T.write_transit_class_day_count(spark, sf, f"{out_dir}/counts", f"{out_dir}/bad", tag="1", mode="overwrite")


def test_late_lines_with_tiny_blocks_match_a_local_scan(spark, odd):
    rows = sorted((r.seq, r.src, r.day_key) for r in T.swipes(spark, odd).collect())
    latest: dict[str, int] = {}
    want = set()
    for seq, src, day in rows:
        if src in latest and day < latest[src]:
            want.add((seq, src, day, latest[src]))
        latest[src] = max(latest.get(src, day), day)
    got = {tuple(r) for r in T.late_lines(T.swipes(spark, odd), block_lines=7).collect()}
    assert got == want and want
