"""How well the outfit recommender finds matching sets that it has not seen.

Every fifth matching set is held out: the recommender works with the others,
and its list for an item is compared with the item's partners in the sets held
out.  Lists are never expanded: only the places of the wanted items in them and
their lengths are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.materialize import checkpointed
from batchlens.plans.retail import SUBSTITUTED_BASE_SQL, companions, parse_outfits, substitute_cold_items, with_recommendations
from batchlens.sources.tables import read_table

#: Matching sets whose id ends in one of these digits are held out.
HELD_OUT = "[05]$"


def partners(labels: DataFrame, members: DataFrame) -> DataFrame:
    """``label, item_id``: the distinct other members of all lines that contain the label."""
    holding = members.select(F.col("item_id").alias("label"), "seq").join(labels.select("label").distinct(), "label", "left_semi").distinct()
    return holding.join(members.select("seq", "item_id"), "seq").where("item_id != label").select("label", "item_id").distinct()


def wanted_places(truth: DataFrame, probes: DataFrame, companion_rows: DataFrame, members: DataFrame) -> DataFrame:
    """``probe, items, ranks, size``: where the probe's list has the truth of its labels and the labels themselves."""
    wanted = truth.union(truth.select("label", F.col("label").alias("item_id")).distinct()).join(probes, "label")
    return with_recommendations(wanted.groupBy("probe").agg(F.collect_set("item_id").alias("wanted")), companion_rows, members)


def average_precision(truth: DataFrame, probes: DataFrame, ranked: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """``label, truth, recommended, hits, ap`` of the lists ``ranked(probe, item_id, rank)``.

    ``probes(label, probe)`` says whose list a label gets.  The label itself is
    left out of its list, so items behind it move up by one.  If ``ranked`` has
    only the wanted places, ``sizes(probe, _size)`` tells how long the lists are.
    """
    wanted = truth.withColumn("_self", F.lit(False)).union(truth.select("label", "label", F.lit(True)).distinct())
    places = wanted.join(probes, "label").join(ranked, ["probe", "item_id"], "left")
    per_label = places.groupBy("label", "probe").agg(
        F.count(F.when(~F.col("_self"), F.lit(1))).alias("truth"),
        F.max(F.when(F.col("_self"), F.col("rank"))).alias("_own"),
        F.array_sort(F.collect_list(F.when(~F.col("_self"), F.col("rank")))).alias("_ranks"),
    )
    if sizes is None:
        sizes = ranked.groupBy("probe").agg(F.count(F.lit(1)).alias("_size"))
    place = lambda r: r - F.when(F.col("_own") < r, 1).otherwise(0)
    gains = F.transform("_ranks", lambda r, i: (i + 1) / place(r))
    return per_label.join(sizes, "probe", "left").select(
        "label",
        "truth",
        (F.coalesce("_size", F.lit(0)) - F.when(F.col("_own").isNull(), 0).otherwise(1)).cast("long").alias("recommended"),
        F.size("_ranks").cast("long").alias("hits"),
        (F.aggregate(gains, F.lit(0.0), lambda a, b: a + b) / F.col("truth")).alias("ap"),
    )


def outfit_recommendation_evaluation(spark: SparkSession, root: str, held_out: str = HELD_OUT) -> DataFrame:
    """For every test item with partners in the sets held out, how well its list finds them."""
    tests, catalog, purchases, lines = (read_table(spark, root, n) for n in ("test_items", "catalog", "purchases", "outfit_lines"))
    members = parse_outfits(lines)
    unseen = F.col("set_id").rlike(held_out)
    probes = checkpointed(substitute_cold_items(tests, catalog, purchases).select("label", "probe").distinct())
    truth = checkpointed(partners(probes, members.where(unseen)))
    found = checkpointed(wanted_places(truth, probes, companions(probes, purchases), members.where(~unseen)))
    ranked = found.select("probe", F.explode(F.arrays_zip("items", "ranks")).alias("_at")).select("probe", F.col("_at.items").alias("item_id"), F.col("_at.ranks").alias("rank"))
    return average_precision(truth, probes, ranked, found.select("probe", F.col("size").alias("_size")))


def mean_average_precision(evaluation: DataFrame) -> float | None:
    """The mean of ``ap`` over all labels; None without any."""
    return evaluation.agg(F.avg("ap")).first()[0]


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

OUTFIT_EVALUATION_SQL = SUBSTITUTED_BASE_SQL.replace(
    "JOIN members m", "JOIN (SELECT * FROM members WHERE NOT regexp_matches(set_id, '[05]$')) m"
) + """
, held AS (SELECT * FROM members WHERE regexp_matches(set_id, '[05]$')),
truth AS (
  SELECT DISTINCT s.label, b.item_id FROM subst s JOIN held a ON a.item_id = s.label JOIN held b ON b.seq = a.seq
  WHERE b.item_id <> s.label
),
own_lists AS (
  SELECT s.label, r.item_id, row_number() OVER (PARTITION BY s.label ORDER BY r.rank) AS place
  FROM (SELECT DISTINCT label, probe FROM subst) s JOIN ranked r ON r.probe = s.probe WHERE r.item_id <> s.label
),
found AS (
  SELECT o.label, o.place, row_number() OVER (PARTITION BY o.label ORDER BY o.place) AS nth
  FROM own_lists o JOIN truth t ON t.label = o.label AND t.item_id = o.item_id
)
SELECT t.label, t.n AS truth, coalesce(o.n, 0) AS recommended, coalesce(f.n, 0) AS hits, coalesce(f.gain, 0) / t.n AS ap
FROM (SELECT label, count(*) AS n FROM truth GROUP BY label) t
LEFT JOIN (SELECT label, count(*) AS n FROM own_lists GROUP BY label) o ON o.label = t.label
LEFT JOIN (SELECT label, count(*) AS n, sum(nth::DOUBLE / place) AS gain FROM found GROUP BY label) f ON f.label = t.label
"""
