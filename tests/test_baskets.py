"""Association rules: reference SQL on the tables, and a made-up history at the edge of the support."""

from __future__ import annotations

from decimal import Decimal

from batchlens.plans import baskets as B
from oracle import assert_same_rows


def test_rules_match_reference_sql(spark, sf):
    assert_same_rows(B.item_association_rules(spark, sf), sf, B.ASSOCIATION_RULES_SQL)


def test_rules_match_reference_sql_on_odd_rows(spark, odd):
    assert_same_rows(B.item_association_rules(spark, odd), odd, B.ASSOCIATION_RULES_SQL)


def test_support_at_the_threshold_counts(spark):
    # Made-up purchases: ten baskets, three of them with x and y, two with x and z.
    rows = [(1, f"u{i}", "x", "20160101") for i in range(5)] + [(1, f"u{i}", "y", "20160101") for i in range(3)]
    rows += [(1, f"u{i}", "z", "20160101") for i in range(3, 10)] + [(1, "u0", "x", "20160101"), (1, "u9", "x", None)]
    purchases = spark.createDataFrame(rows, "seq long, user_id string, item_id string, day string")
    got = {(r.antecedent, r.consequent): r for r in B.association_rules(purchases, Decimal("0.3")).collect()}
    assert set(got) == {("x", "y"), ("y", "x")}
    rule = got["y", "x"]
    assert (rule.n, rule.support, rule.confidence, rule.lift) == (3, 0.3, 1.0, 2.0)
    assert not B.association_rules(purchases.limit(0)).collect()


def test_repeats_and_missing_values_do_not_make_rules(spark):
    # Made-up purchases: r is bought often but in one basket, and baskets without a user count although they hold no pairs.
    rows = [(f"u{i}", item, "20160101") for i in range(4) for item in "xy"] + [("u0", "r", "20160101")] * 9
    rows += [(None, "x", "20160101"), (None, "y", "20160101"), ("u9", None, "20160101"), ("u8", "x", None), ("u8", "y", "2016010"), (None, None, None)]
    purchases = spark.createDataFrame(rows, "user_id string, item_id string, day string")
    for least in ("0.5", "0.00001"):  # few items can be frequent, and any number can
        got = {(r.antecedent, r.consequent): r for r in B.association_rules(purchases, Decimal(least)).where("n > 1").collect()}
        assert set(got) == {("x", "y"), ("y", "x")}
        assert (got["x", "y"].n, got["x", "y"].support, got["x", "y"].confidence) == (4, 4 / 6, 4 / 5)


def test_purchases_of_rare_items_are_not_shuffled(spark, sf):
    plan = B.item_association_rules(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan and "SortMergeJoin [item_id" not in plan
    rare = B.item_association_rules(spark, sf, Decimal("0.00001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in rare  # any number of items can be frequent
