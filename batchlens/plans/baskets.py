"""Which items are bought together: association rules over purchase baskets.

A basket is the set of items that one user bought on one day.  A pair can only
be frequent if both of its items are, so purchases of rare items leave before
anything is shuffled; the items that stay number at most the mean number of
purchases in a basket divided by the wanted support, however large the history is.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.plans.retail import valid_day_purchases
from batchlens.sources.tables import read_table

#: Share of all baskets that must hold both items of a rule.
MIN_SUPPORT = Decimal("0.001")
#: From this support on, the items that can be frequent are few enough to be sent to every task.
FEW_ITEMS_SUPPORT = Decimal("0.0001")


def association_rules(purchases: DataFrame, min_support: Decimal = MIN_SUPPORT) -> DataFrame:
    """Rules ``antecedent -> consequent`` for pairs in at least ``min_support`` of all baskets, in both directions.

    Purchases without a day of eight digits are left out, and repeats within a basket count once.
    """
    lines = valid_day_purchases(purchases).select("user_id", "day", "item_id")
    baskets = lines.select("user_id", "day").distinct().count()
    least = math.ceil(min_support * baskets)
    # An item is in no more baskets than it has purchases, which are counted without telling baskets apart.
    often = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("bought")).where(F.col("bought") >= least).select("item_id")
    few = min_support >= FEW_ITEMS_SUPPORT
    members = lines.join(F.broadcast(often) if few else often, "item_id", "left_semi").distinct()
    left, right = members.withColumnRenamed("item_id", "a"), members.withColumnRenamed("item_id", "b")
    pairs = left.join(right, ["user_id", "day"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)

    one_way = F.struct(F.col("a").alias("antecedent"), F.col("b").alias("consequent"))
    other_way = F.struct(F.col("b").alias("antecedent"), F.col("a").alias("consequent"))
    held = members.groupBy("item_id").agg(F.count(F.lit(1)).alias("held"))
    held = F.broadcast(held) if few else held
    rules = pairs.select("n", F.inline(F.array(one_way, other_way)))
    rules = rules.join(held.withColumnRenamed("item_id", "antecedent"), "antecedent")
    rules = rules.join(held.withColumnsRenamed({"item_id": "consequent", "held": "other"}), "consequent")
    support, confidence = F.col("n") / F.lit(baskets), F.col("n") / F.col("held")
    lift = F.col("n").cast("double") * baskets / (F.col("held").cast("double") * F.col("other"))
    return rules.select("antecedent", "consequent", "n", support.alias("support"), confidence.alias("confidence"), lift.alias("lift"))


def item_association_rules(spark: SparkSession, root: str, min_support: Decimal = MIN_SUPPORT) -> DataFrame:
    """Items bought together by the same user on the same day, with support, confidence and lift."""
    return association_rules(read_table(spark, root, "purchases"), min_support)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

ASSOCIATION_RULES_SQL = """
WITH lines AS (
  SELECT DISTINCT user_id, day, item_id FROM purchases WHERE regexp_full_match(day, '[0-9]{8}')
), total AS (
  SELECT count(*) AS b FROM (SELECT DISTINCT user_id, day FROM lines)
), items AS (
  SELECT item_id, count(*) AS n FROM lines GROUP BY item_id
), pairs AS (
  SELECT l.item_id AS antecedent, r.item_id AS consequent, count(*) AS n
  FROM lines l JOIN lines r ON l.user_id = r.user_id AND l.day = r.day AND l.item_id <> r.item_id GROUP BY 1, 2
)
SELECT antecedent, consequent, p.n, p.n / b AS support, p.n / x.n AS confidence, p.n * b / (x.n * y.n) AS lift
FROM pairs p CROSS JOIN total JOIN items x ON x.item_id = antecedent JOIN items y ON y.item_id = consequent
WHERE p.n * 1000 >= b
"""
