"""Retail jobs: hand-made history with known answers, then every query against reference SQL."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from batchlens.plans import retail as RT
from oracle import assert_same_rows

# Made-up history, catalogue, outfits and test items, including broken days and empty slots.
HISTORY = [
    ("u1", "10", "20140110"), ("u1", "20", "20140305"), ("u2", "10", "20140501"),
    ("u2", "30", "20130308"), ("u2", "40", "20140302"), ("u3", "50", "20140720"),
    ("u4", "99x", None), ("u4", "60x", "2014-07-20"),
]
CATALOG = [("11", "A"), ("10", "A"), ("20", "A"), ("30", "B"), ("40", "B"), ("50", "C"), ("60", "D"), ("11", "B")]
OUTFITS = ["1 20,21;70", "2 80;30;70", "3 40;90", "4 200;300", "5", "6 ;;,,7;"]
TESTS = ["10", "11", "50", "60", "99", "10"]


@pytest.fixture()
def tables(spark):
    history = spark.createDataFrame([(i, *r) for i, r in enumerate(HISTORY)], "seq bigint, user_id string, item_id string, day string")
    catalog = spark.createDataFrame([(i, *r) for i, r in enumerate(CATALOG)], "seq bigint, item_id string, category string")
    outfits = spark.createDataFrame(list(enumerate(OUTFITS)), "seq bigint, line string")
    tests = spark.createDataFrame(list(enumerate(TESTS)), "seq bigint, item_id string")
    return tests, catalog, history, outfits


def test_substitution(tables):
    tests, catalog, history, _ = tables
    got = {r.seq: (r.label, r.probe, r.replaced) for r in RT.substitute_cold_items(tests, catalog, history).collect()}
    assert got == {
        0: ("10", "10", False), 1: ("11", "10", True), 2: ("50", "50", False),
        3: ("60", "60", False), 4: ("99", "99", False), 5: ("10", "10", False),
    }


def test_outfit_members(tables):
    members = RT.parse_outfits(tables[3])
    assert [tuple(r) for r in members.where("seq = 0").orderBy("slot", "pos").collect()] == [
        (0, "1", 0, 0, "20"), (0, "1", 0, 1, "21"), (0, "1", 1, 0, "70")
    ]
    assert [tuple(r)[2:] for r in members.where("seq = 5").collect()] == [(2, 2, "7")]
    assert members.where("seq = 4").count() == 0


def test_companions_and_recommendations(tables):
    tests, catalog, history, outfits = tables
    probes = tests.select(F.col("item_id").alias("probe")).distinct()
    comp = {(r.probe, r.user_id): (r.companion, r.distance) for r in RT.companions(probes, history).collect()}
    # probe 10: anchor (110 + 501) div 2 = 305; u2's 30 (0308) ties 40 (0302) at 3 and comes first.
    assert comp == {("10", "u1"): ("20", 0), ("10", "u2"): ("30", 3), ("50", "u3"): ("50", 0)}
    pairs = tests.select("seq", F.col("item_id").alias("label"), F.col("item_id").alias("probe"))
    recs = {r.seq: r.items for r in RT.recommend(pairs, history, RT.parse_outfits(outfits)).collect()}
    assert recs[0] == ["20", "21", "70", "80", "30"] and recs[5] == recs[0]
    assert recs[1] == [] and recs[2] == []


def test_max_buyers_cap(tables):
    tests, _, history, _ = tables
    probes = tests.select(F.col("item_id").alias("probe")).distinct()
    kept = RT.first_buyers(probes, history, max_buyers=1)
    anchors = {r.probe: (r.buyers, r.anchor) for r in RT.anchors_of(kept).collect()}
    assert anchors == {"10": (1, 110), "50": (1, 720)}


QUERIES = [
    (RT.cold_items, RT.COLD_ITEMS_SQL),
    (RT.warm_items, RT.WARM_ITEMS_SQL),
    (RT.item_category, RT.ITEM_CATEGORY_SQL),
    (RT.category_first_warm_item, RT.CATEGORY_FIRST_WARM_ITEM_SQL),
    (RT.cold_item_substitution, RT.COLD_ITEM_SUBSTITUTION_SQL),
    (RT.cold_item_report, RT.COLD_ITEM_REPORT_SQL),
    (RT.item_buyers, RT.ITEM_BUYERS_SQL),
    (RT.first_buyers_per_item, RT.FIRST_BUYERS_SQL),
    (RT.season_anchor, RT.SEASON_ANCHOR_SQL),
    (RT.item_season_all, RT.ITEM_SEASON_ALL_SQL),
    (RT.nearest_companion, RT.NEAREST_COMPANION_SQL),
    (RT.outfit_members, RT.OUTFIT_MEMBERS_SQL),
    (RT.matching_sets, RT.MATCHING_SETS_SQL),
    (RT.recommended_items_ranked, RT.RECOMMENDED_ITEMS_RANKED_SQL),
    (RT.outfit_recommendation, RT.OUTFIT_RECOMMENDATION_SQL),
    (RT.outfit_recommendation_with_fallback, RT.OUTFIT_RECOMMENDATION_WITH_FALLBACK_SQL),
    (RT.zip_labels_with_probes, RT.ZIP_LABELS_WITH_PROBES_SQL),
    (RT.category_top_items, RT.CATEGORY_TOP_ITEMS_SQL),
    (RT.purchases_validate, RT.PURCHASES_VALIDATE_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_substitution_is_idempotent(spark, sf):
    from batchlens.sources.tables import read_table

    tests, catalog, purchases = (read_table(spark, sf, n) for n in ("test_items", "catalog", "purchases"))
    once = RT.substitute_cold_items(tests, catalog, purchases)
    again = RT.substitute_cold_items(once.select("seq", F.col("probe").alias("item_id")), catalog, purchases)
    assert again.where("replaced").count() == 0
    warm = RT.bought_items(purchases)
    assert once.where("replaced").join(warm, F.col("probe") == F.col("item_id"), "left_anti").count() == 0


def test_distinct_buyers_within_tolerance(spark, sf):
    from batchlens.sources.tables import read_table

    exact = {
        r.item_id: r.c
        for r in read_table(spark, sf, "purchases").groupBy("item_id").agg(F.countDistinct("user_id").alias("c")).collect()
    }
    est = {r.item_id: r.buyers for r in RT.distinct_buyers_per_item_approx(spark, sf).collect()}
    assert est.keys() == exact.keys()
    misses = sum(abs(est[k] - exact[k]) > 0.05 * exact[k] for k in exact)
    assert misses <= 0.05 * len(exact)


def test_written_recommendations(spark, sf, out_dir):
    RT.write_outfit_recommendation_with_fallback(spark, sf, f"{out_dir}/rec")
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{out_dir}/rec/part-*")))
    lines = raw.decode("utf-8").split("\r\n")
    assert lines[-1] == ""
    want = RT.outfit_recommendation_with_fallback(spark, sf).orderBy("seq").collect()
    assert lines[:-1] == [f"{r.label} {','.join(r.items)}" for r in want]


def test_written_validation(spark, sf, out_dir):
    RT.write_purchases_validate(spark, sf, f"{out_dir}/ok", f"{out_dir}/bad")
    ok = spark.read.parquet(f"{out_dir}/ok").count()
    bad = spark.read.parquet(f"{out_dir}/bad")
    from batchlens.sources.tables import read_table

    assert ok + bad.count() == read_table(spark, sf, "purchases").count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "day is null", "day is not 8 digits", "day is not a calendar date"
    }


def test_member_order_follows_line_slot_position(spark):
    # Made-up lines, one with a very large seq that cannot be packed.
    rows = [(3, "a 1,2;3"), (1, "b 4;5,6"), (2, "c ;7")]
    for extra in ([], [(2**61, "d 8")]):
        lines = spark.createDataFrame(rows + extra, "seq long, line string")
        ordered = RT.ordered_members(RT.parse_outfits(lines)).orderBy("member_order").collect()
        got = [(r.seq, r.slot, r.pos) for r in ordered]
        assert got == sorted(got)
        assert len({r.member_order for r in ordered}) == len(ordered)


def test_recommendation_lists_have_no_repeats_and_dense_ranks(spark, sf):
    ranked = RT.recommended_items_ranked(spark, sf).collect()
    by_probe: dict[str, list] = {}
    for r in ranked:
        by_probe.setdefault(r.probe, []).append(r)
    for rows in by_probe.values():
        items = [r.item_id for r in rows]
        assert len(items) == len(set(items))
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def test_limited_lists_are_the_start_of_the_full_ones(spark, odd):
    full = {r.seq: r["items"] for r in RT.outfit_recommendation(spark, odd).collect()}
    assert max(map(len, full.values())) > 7
    for most in (1, 7):
        assert {r.seq: r["items"] for r in RT.outfit_recommendation(spark, odd, max_items=most).collect()} == {seq: items[:most] for seq, items in full.items()}


def test_companion_shared_by_probes_has_one_list(spark):
    """Made-up sets: a companion in two lines, one of which repeats an item."""
    lines = spark.createDataFrame([(1, "s1 a,b;c"), (2, "s2 b;d,a"), (3, "s3 e")], "seq long, line string")
    bought = spark.createDataFrame([("p", "b"), ("q", "b"), ("q", "none")], "probe string, companion string")
    rows = RT.companion_items(bought, RT.parse_outfits(lines)).orderBy("member_order").collect()
    assert [(r.companion, r.item_id) for r in rows] == [("b", "a"), ("b", "b"), ("b", "c"), ("b", "d")]


def _counted(df):
    """The same rows, and how many of them have been computed so far."""
    computed = df.sparkSession.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    return df.mapInPandas(run, df.schema), computed


def test_companions_are_computed_once_for_ranked_items(tables):
    bought, computed = _counted(tables[0].sparkSession.createDataFrame([("p", "20"), ("q", "30"), ("q", "40")], "probe string, companion string"))
    assert RT.ranked_recommendations(bought, RT.parse_outfits(tables[3])).count() == 8
    assert computed.value == 3


def test_substitutes_are_found_once(tables, monkeypatch):
    tests, catalog, history, outfits = tables
    counted, computed = _counted(tests)
    monkeypatch.setattr(RT, "_tables", lambda *_: [counted, catalog, history, outfits])
    assert RT.outfit_recommendation_with_fallback(tests.sparkSession, "").count() == len(TESTS)
    assert computed.value == len(TESTS)
