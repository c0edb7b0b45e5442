"""Retail: cold-item substitution and outfit recommendations from purchase history.

Inputs
------
``purchases(seq, user_id, item_id, day)``  history; ``day`` is ``yyyyMMdd`` text
``catalog(seq, item_id, category)``        an item's category is on its lowest-seq line
``test_items(seq, item_id)``               items to recommend for, in file order
``outfit_lines(seq, line)``                matching sets ``set_id a,b;c;d,e``

Ids are compared as exact text (``07`` is not ``7``).  An item is *warm* when it
appears in any purchase, else *cold*.  A purchase has a valid day when ``day``
is exactly 8 ASCII digits; ``mmdd`` is its last four digits as a number, the
year ignored.

Recommendation for a probe item: take its first ``max_buyers`` valid-day
purchases by seq (repeat buyers counted); its *season* is the truncated mean
``mmdd`` over them.  Each distinct buyer's *companion* is their valid-day
purchase, of any item, nearest the season (ties: lowest seq).  The recommended
items are the members of every outfit line holding a companion, in member
order (line seq, slot, position), first occurrences only.

All probes go through the same joins at once.  History is cut down early: warm
checks use the distinct bought items, only purchases of probes are ranked and
only their buyers' history is looked at, which is cut to the first purchase
per (user, mmdd) before the nearest match.  Broadcasts are left to adaptive execution, which checks
the runtime size of each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.fields import field, split_fields
from batchlens.operators.components import connected_components
from batchlens.operators.materialize import checkpointed
from batchlens.operators.nearest import nearest_match
from batchlens.operators.ordered_union import ordered_union
from batchlens.operators.positions import with_position
from batchlens.operators.relational import first_n_per_key, first_per_key
from batchlens.operators.validation import Parsed, split_valid, write_parsed
from batchlens.sources.tables import read_table
from batchlens.sources.text import write_delimited, write_item_lists

MAX_BUYERS = 1000
VALID_DAY = r"^[0-9]{8}\z"


# ---- building blocks ------------------------------------------------------------------


def bought_items(purchases: DataFrame) -> DataFrame:
    """Distinct purchased item ids; de-duplicated in each task before the shuffle."""
    return purchases.select("item_id").distinct()


def valid_day_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases whose day is 8 ASCII digits, with ``mmdd``."""
    ok = F.coalesce(F.col("day").rlike(VALID_DAY), F.lit(False))
    return purchases.where(ok).withColumn("mmdd", F.substring("day", 5, 4).cast("int"))


def first_categories(catalog: DataFrame) -> DataFrame:
    """``item_id, category`` from every item's lowest-seq catalog line."""
    return first_per_key(catalog, "item_id", "seq").select("item_id", "category")


def with_warm_flag(df: DataFrame, purchases: DataFrame, item: str = "item_id") -> DataFrame:
    flags = bought_items(purchases).withColumnRenamed("item_id", "_bought").withColumn("_warm", F.lit(True))
    joined = df.join(flags, F.col(item) == F.col("_bought"), "left")
    return joined.withColumn("warm", F.coalesce(F.col("_warm"), F.lit(False))).drop("_bought", "_warm")


def first_warm_per_category(catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per category, the lowest-seq catalog line whose item is warm: ``category, item_id, seq``."""
    flagged = with_warm_flag(catalog.where(F.col("category").isNotNull()), purchases)
    return first_per_key(flagged.where("warm"), "category", "seq").select("category", "item_id", "seq")


def substitute_cold_items(tests: DataFrame, catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """``seq, label, probe, replaced`` for every test row.

    Warm items keep themselves; a cold item with a category takes that
    category's first warm item in catalogue order; anything else keeps itself.
    Categories are reduced to one substitute each before joining, so the join
    never fans out over a category's items.
    """
    subs = first_warm_per_category(catalog, purchases).select("category", F.col("item_id").alias("_sub"))
    rows = with_warm_flag(tests, purchases).join(first_categories(catalog), "item_id", "left")
    rows = rows.join(subs, "category", "left")
    replaced = ~F.col("warm") & F.col("_sub").isNotNull()
    return rows.select(
        "seq",
        F.col("item_id").alias("label"),
        F.when(replaced, F.col("_sub")).otherwise(F.col("item_id")).alias("probe"),
        replaced.alias("replaced"),
    )


def first_buyers(probes: DataFrame, purchases: DataFrame, max_buyers: int = MAX_BUYERS) -> DataFrame:
    """Each probe's first ``max_buyers`` valid-day purchases: ``probe, n, seq, user_id, mmdd``."""
    asked = valid_day_purchases(purchases).join(probes.select(F.col("probe").alias("item_id")).distinct(), "item_id", "left_semi")
    first = first_n_per_key(asked, "item_id", "seq", max_buyers, position="n")
    return first.select(F.col("item_id").alias("probe"), F.col("n").cast("int").alias("n"), "seq", "user_id", "mmdd")


def anchors_of(buyers: DataFrame, key: str = "probe") -> DataFrame:
    """``key, buyers, anchor``: the truncated mean mmdd of the kept purchases."""
    agg = buyers.groupBy(key).agg(F.count(F.lit(1)).alias("buyers"), F.sum("mmdd").alias("_sum"))
    return agg.select(
        key,
        F.col("buyers").cast("int").alias("buyers"),
        F.expr("_sum div buyers").cast("int").alias("anchor"),
    )


def companions(probes: DataFrame, purchases: DataFrame, max_buyers: int = MAX_BUYERS) -> DataFrame:
    """``probe, user_id, companion, distance, companion_seq`` for each buyer of each probe.

    The kept buyers (at most ``max_buyers`` per probe) feed three branches, so
    they are checkpointed once instead of re-reading the history per branch.
    """
    buyers = checkpointed(first_buyers(probes, purchases, max_buyers))
    pairs = buyers.select("probe", "user_id").distinct().join(anchors_of(buyers), "probe")
    history = valid_day_purchases(purchases).join(pairs.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", "mmdd", F.col("seq").alias("companion_seq"), F.col("item_id").alias("companion")
    )
    best = nearest_match(pairs.select("probe", "user_id", "anchor"), history, ["user_id"], "anchor", "mmdd", ["companion_seq"])
    return best.select("probe", "user_id", "companion", F.col("distance").cast("int"), "companion_seq")


def parse_outfits(lines: DataFrame) -> DataFrame:
    """One row per non-empty member: ``seq, set_id, slot, pos, item_id``.

    A line splits at its first space into the set id and the slots; text after a
    second space is ignored and a line without a space has no members.  Slots
    split at ``;`` and alternatives at ``,``; empty pieces keep their index.
    """
    f = split_fields("line", " ")
    slots = lines.select("seq", field(f, 0).alias("set_id"), field(f, 1).alias("_slots")).where(
        F.col("_slots").isNotNull()
    )
    by_slot = slots.select("seq", "set_id", F.posexplode(split_fields("_slots", ";")).alias("slot", "_alts"))
    members = by_slot.select(
        "seq", "set_id", "slot", F.posexplode(split_fields("_alts", ",")).alias("pos", "item_id")
    ).where(F.col("item_id") != "")
    return members.select("seq", "set_id", F.col("slot").cast("int"), F.col("pos").cast("int"), "item_id")


def ordered_members(members: DataFrame) -> DataFrame:
    """Members with ``member_order``, a single number that sorts like (line seq, slot, pos).

    Slot and position are 31-bit numbers, so the three fit side by side into a
    38-digit decimal, and first occurrences become a hash ``min``.
    """
    if "member_order" in members.columns:
        return members
    within = F.shiftleft(F.col("slot").cast("long"), 31) + F.col("pos")
    line = F.col("seq").cast("decimal(19,0)") * F.lit(2**62).cast("decimal(19,0)")
    return members.withColumn("member_order", (line + within).cast("decimal(38,0)"))


def companion_items(bought: DataFrame, members: DataFrame, max_items: int | None = None) -> DataFrame:
    """``companion, item_id, member_order``: the items of all lines that hold a companion, each at its first place.

    The list is made once for each ``companion`` in ``bought``, however many probes share it, and cut after its
    first ``max_items`` items.
    """
    ordered = ordered_members(members)
    lines = bought.select("companion").distinct().join(ordered.select(F.col("item_id").alias("companion"), "seq"), "companion").distinct()
    items = lines.join(ordered.select("seq", "item_id", "member_order"), "seq").groupBy("companion", "item_id").agg(F.min("member_order").alias("member_order"))
    return items if max_items is None else first_n_per_key(items, "companion", "member_order", max_items)


def with_recommendations(rows: DataFrame, companion_rows: DataFrame, members: DataFrame, max_items: int | None = None) -> DataFrame:
    """Add ``items`` to ``rows(probe, ...)``: members of lines holding a companion, first occurrences in member order.

    With ``max_items``, only that many first items are looked for.  They are among the first of the companions'
    lists, so the rest of those lists is never read.  If rows have ``wanted`` items, see :func:`ordered_union`.
    """
    pairs = checkpointed(companion_rows.select("probe", "companion").distinct())
    keys = pairs.groupBy("probe").agg(F.collect_list("companion").alias("keys"))
    asked = rows.join(keys, "probe", "left").withColumn("keys", F.coalesce("keys", F.array().cast("array<string>")))
    within = F.pmod("member_order", F.lit(2**62).cast("decimal(38,0)"))
    lists = companion_items(pairs, members, max_items).withColumn("_within", within)
    lists = lists.select(
        F.col("companion").alias("key"), F.expr(f"(member_order - _within) div {2**62}").alias("first"), F.col("_within").cast("long").alias("second"), F.col("item_id").alias("item")
    )
    return ordered_union(asked, lists, max_items)


def ranked_recommendations(companion_rows: DataFrame, members: DataFrame, max_items: int | None = None) -> DataFrame:
    """``probe, item_id, rank``: the recommended items of every probe with companions, one row each."""
    found = checkpointed(companion_rows.select("probe", "companion").distinct())
    lists = with_recommendations(found.select("probe").distinct(), found, members, max_items)
    return lists.select("probe", F.posexplode("items").alias("_at", "item_id")).select("probe", "item_id", (F.col("_at") + 1).alias("rank"))


def recommend(
    pairs: DataFrame, purchases: DataFrame, members: DataFrame, max_buyers: int = MAX_BUYERS, max_items: int | None = None
) -> DataFrame:
    """For ``pairs(seq, label, probe)`` add ``items``: the recommendation for the probe, or its first ``max_items``.

    Labels without any recommendation keep an empty list.
    """
    return with_recommendations(pairs, companions(pairs.select("probe").distinct(), purchases, max_buyers), members, max_items)


# ---- queries -------------------------------------------------------------------------


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _probes(tests: DataFrame) -> DataFrame:
    return tests.select(F.col("item_id").alias("probe")).distinct()


def cold_items(spark: SparkSession, root: str) -> DataFrame:
    """Test rows whose item was never bought."""
    tests, purchases = _tables(spark, root, "test_items", "purchases")
    return tests.join(bought_items(purchases), "item_id", "left_anti").select("seq", "item_id")


def warm_items(spark: SparkSession, root: str) -> DataFrame:
    """Test rows whose item was bought at least once."""
    tests, purchases = _tables(spark, root, "test_items", "purchases")
    return tests.join(bought_items(purchases), "item_id", "left_semi").select("seq", "item_id")


def item_category(spark: SparkSession, root: str) -> DataFrame:
    """Each test row with the category of its item's first catalogue line."""
    tests, catalog = _tables(spark, root, "test_items", "catalog")
    return tests.join(first_categories(catalog), "item_id", "left").select("seq", "item_id", "category")


def category_first_warm_item(spark: SparkSession, root: str) -> DataFrame:
    """For every category, its first warm item in catalogue order."""
    catalog, purchases = _tables(spark, root, "catalog", "purchases")
    return first_warm_per_category(catalog, purchases)


def cold_item_substitution(spark: SparkSession, root: str) -> DataFrame:
    """Every test row with the probe used for it: itself, or its category's first warm item."""
    tests, catalog, purchases = _tables(spark, root, "test_items", "catalog", "purchases")
    return substitute_cold_items(tests, catalog, purchases)


def write_cold_item_substitution(spark: SparkSession, root: str, out: str, mode: str = "error") -> None:
    """Write ``label<TAB>probe`` lines in test-file order."""
    write_delimited(cold_item_substitution(spark, root), out, ["label", "probe"], "seq", mode=mode)


def cold_item_report(spark: SparkSession, root: str) -> DataFrame:
    """Per category: distinct catalogue items, how many were bought, how many never."""
    catalog, purchases = _tables(spark, root, "catalog", "purchases")
    flagged = with_warm_flag(first_categories(catalog), purchases)
    counts = flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"), F.count(F.when(F.col("warm"), F.lit(1))).alias("warm")
    )
    return counts.withColumn("cold", F.col("items") - F.col("warm"))


def item_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase of every distinct test item: ``probe, user_id, day, seq``."""
    tests, purchases = _tables(spark, root, "test_items", "purchases")
    probes = checkpointed(_probes(tests))  # a stored side keeps the join plain, so that a hot item's rows can be split
    hits = purchases.join(probes, F.col("item_id") == F.col("probe"))
    return hits.select("probe", "user_id", "day", "seq")


def first_buyers_per_item(spark: SparkSession, root: str, n: int = MAX_BUYERS) -> DataFrame:
    """Each test item's first ``n`` valid-day purchases in history order."""
    tests, purchases = _tables(spark, root, "test_items", "purchases")
    return first_buyers(_probes(tests), purchases, n)


def season_anchor(spark: SparkSession, root: str, n: int = MAX_BUYERS) -> DataFrame:
    """Each test item's season: truncated mean mmdd of its first ``n`` valid-day purchases."""
    tests, purchases = _tables(spark, root, "test_items", "purchases")
    return anchors_of(first_buyers(_probes(tests), purchases, n))


def item_season_all(spark: SparkSession, root: str, n: int = MAX_BUYERS) -> DataFrame:
    """The season of every bought item with a valid-day purchase."""
    (purchases,) = _tables(spark, root, "purchases")
    kept = first_n_per_key(valid_day_purchases(purchases), "item_id", "seq", n)
    return anchors_of(kept, "item_id")


def nearest_companion(spark: SparkSession, root: str, n: int = MAX_BUYERS) -> DataFrame:
    """Each test item's buyers with their purchase nearest the item's season."""
    tests, purchases = _tables(spark, root, "test_items", "purchases")
    return companions(_probes(tests), purchases, n)


def outfit_members(spark: SparkSession, root: str) -> DataFrame:
    """Matching-set lines as one row per member item."""
    (lines,) = _tables(spark, root, "outfit_lines")
    return parse_outfits(lines)


def matching_sets(spark: SparkSession, root: str) -> DataFrame:
    """``probe, set_id`` for every set holding a companion of one of the probe's buyers."""
    tests, purchases, lines = _tables(spark, root, "test_items", "purchases", "outfit_lines")
    held = companions(_probes(tests), purchases).groupBy("probe").agg(F.collect_set("companion").alias("keys"))
    place = F.lit(0).cast("long")  # sets have no order
    sets = parse_outfits(lines).select(F.col("item_id").alias("key"), F.col("set_id").alias("item")).distinct()
    found = ordered_union(held, sets.select("key", place.alias("first"), place.alias("second"), "item"))
    return found.select("probe", F.explode("items").alias("set_id"))


def recommended_items_ranked(spark: SparkSession, root: str) -> DataFrame:
    """``probe, item_id, rank``: the union of the probe's matching lines in member order."""
    tests, purchases, lines = _tables(spark, root, "test_items", "purchases", "outfit_lines")
    return ranked_recommendations(companions(_probes(tests), purchases), parse_outfits(lines))


def outfit_recommendation(spark: SparkSession, root: str, max_items: int | None = None) -> DataFrame:
    """One row per test row: ``seq, label, items`` recommended for the item itself."""
    tests, purchases, lines = _tables(spark, root, "test_items", "purchases", "outfit_lines")
    pairs = tests.select("seq", F.col("item_id").alias("label"), F.col("item_id").alias("probe"))
    return recommend(pairs, purchases, parse_outfits(lines), max_items=max_items).select("seq", "label", "items")


def write_outfit_recommendation(spark: SparkSession, root: str, out: str, mode: str = "error") -> None:
    """Write ``label item,item,...`` CRLF lines in test-file order."""
    write_item_lists(outfit_recommendation(spark, root), out, "label", "items", "seq", mode=mode)


def outfit_recommendation_with_fallback(spark: SparkSession, root: str, max_items: int | None = None) -> DataFrame:
    """Recommendations through a bought substitute when the test item was never bought."""
    tests, catalog, purchases, lines = _tables(spark, root, "test_items", "catalog", "purchases", "outfit_lines")
    pairs = checkpointed(substitute_cold_items(tests, catalog, purchases).select("seq", "label", "probe"))
    return recommend(pairs, purchases, parse_outfits(lines), max_items=max_items).select("seq", "label", "probe", "items")


def write_outfit_recommendation_with_fallback(spark: SparkSession, root: str, out: str, mode: str = "error") -> None:
    """Write ``label item,item,...`` CRLF lines under the original labels, in test-file order."""
    write_item_lists(outfit_recommendation_with_fallback(spark, root), out, "label", "items", "seq", mode=mode)


def zip_labels_with_probes(spark: SparkSession, root: str, right_skip: int = 1) -> DataFrame:
    """Pair the i-th test label with the (i + right_skip)-th substitution probe, both in seq order.

    Labels and probes come from the same test rows, so the rows are numbered
    once and the numbering is joined with itself, shifted by ``right_skip``.
    """
    tests, catalog, purchases = _tables(spark, root, "test_items", "catalog", "purchases")
    numbered = with_position(substitute_cold_items(tests, catalog, purchases).select("seq", "label", "probe"), "seq")
    labels = numbered.select("pos", "label")
    probes = numbered.select((F.col("pos") - F.lit(right_skip)).alias("pos"), "probe")
    return labels.join(probes, "pos").select("pos", "label", "probe")


def outfit_item_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of items linked, transitively, by appearing in the same outfit line."""
    (lines,) = _tables(spark, root, "outfit_lines")
    return connected_components(parse_outfits(lines), "item_id", "seq")


def category_top_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most bought items of every category (ties by item id), ranked 1..k."""
    catalog, purchases = _tables(spark, root, "catalog", "purchases")
    counts = purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    cats = first_categories(catalog).where(F.col("category").isNotNull())
    ranked = first_n_per_key(counts.join(cats, "item_id"), "category", [F.desc("n"), F.asc("item_id")], k, "rank")
    return ranked.select("category", F.col("rank").cast("int"), "item_id", "n")


def parse_purchases(purchases: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Purchases with a real calendar day as ``day: date`` and ``mmdd``; others quarantined."""
    digits = F.coalesce(F.col("day").rlike(VALID_DAY), F.lit(False))
    as_date = F.when(digits & (F.substring("day", 1, 4) != "0000"), F.try_to_date(F.col("day"), "yyyyMMdd"))
    tagged = purchases.withColumn("_date", as_date)
    reason = (
        F.when(F.col("day").isNull(), F.lit("day is null"))
        .when(~digits, F.lit("day is not 8 digits"))
        .when(F.col("_date").isNull(), F.lit("day is not a calendar date"))
    )
    columns = ["seq", "user_id", "item_id", F.col("_date").alias("day"), F.substring("day", 5, 4).cast("int").alias("mmdd")]
    return split_valid(tagged, reason, columns, ["seq", "user_id", "item_id", "day"], on_error, "purchase")


def purchases_validate(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Purchases whose day is a real calendar date, typed."""
    (purchases,) = _tables(spark, root, "purchases")
    return parse_purchases(purchases, on_error).rows


def write_purchases_validate(spark: SparkSession, root: str, out: str, quarantine: str, mode: str = "error") -> None:
    """Store the valid history as a Parquet table and the invalid rows, with reasons, apart."""
    write_parsed(parse_purchases(read_table(spark, root, "purchases")), out, quarantine, mode)


def distinct_buyers_per_item_approx(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct buyers of every bought item (HyperLogLog++, within 5% at 95%)."""
    (purchases,) = _tables(spark, root, "purchases")
    return purchases.groupBy("item_id").agg(F.approx_count_distinct("user_id", rsd).alias("buyers"))


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

_RETAIL_CHAIN_SQL = """
WITH bought AS (SELECT DISTINCT item_id FROM purchases),
first_cat AS (
  SELECT item_id, category FROM catalog
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq) = 1
),
first_warm AS (
  SELECT category, item_id, seq FROM catalog
  WHERE category IS NOT NULL AND item_id IN (SELECT item_id FROM bought)
  QUALIFY row_number() OVER (PARTITION BY category ORDER BY seq) = 1
),
subst AS (
  SELECT t.seq, t.item_id AS label,
         CASE WHEN b.item_id IS NULL AND fw.item_id IS NOT NULL THEN fw.item_id ELSE t.item_id END AS probe,
         (b.item_id IS NULL AND fw.item_id IS NOT NULL) AS replaced
  FROM test_items t
  LEFT JOIN bought b ON t.item_id = b.item_id
  LEFT JOIN first_cat fc ON t.item_id = fc.item_id
  LEFT JOIN first_warm fw ON fc.category = fw.category
),
valid AS (
  SELECT seq, user_id, item_id, day, CAST(substr(day, 5, 4) AS INTEGER) AS mmdd
  FROM purchases WHERE regexp_full_match(day, '[0-9]{8}')
),
probes AS ({probes}),
kept AS (
  SELECT p.probe, CAST(row_number() OVER (PARTITION BY p.probe ORDER BY v.seq) AS INTEGER) AS n,
         v.seq, v.user_id, v.mmdd
  FROM probes p JOIN valid v ON v.item_id = p.probe
  QUALIFY row_number() OVER (PARTITION BY p.probe ORDER BY v.seq) <= 1000
),
anchors AS (
  SELECT probe, CAST(count(*) AS INTEGER) AS buyers, CAST(floor(sum(mmdd) / count(*)) AS INTEGER) AS anchor
  FROM kept GROUP BY probe
),
comp AS (
  SELECT k.probe, k.user_id, v.item_id AS companion, CAST(abs(v.mmdd - a.anchor) AS INTEGER) AS distance,
         v.seq AS companion_seq
  FROM (SELECT DISTINCT probe, user_id FROM kept) k
  JOIN anchors a ON a.probe = k.probe
  JOIN valid v ON v.user_id = k.user_id
  QUALIFY row_number() OVER (PARTITION BY k.probe, k.user_id ORDER BY abs(v.mmdd - a.anchor), v.seq) = 1
),
outfit_split AS (SELECT seq, string_split(line, ' ') AS f FROM outfit_lines),
slot_rows AS (
  SELECT seq, f[1] AS set_id, unnest(string_split(f[2], ';')) AS alts,
         generate_subscripts(string_split(f[2], ';'), 1) - 1 AS slot
  FROM outfit_split WHERE len(f) >= 2
),
members AS (
  SELECT seq, set_id, CAST(slot AS INTEGER) AS slot, CAST(pos AS INTEGER) AS pos, item_id FROM (
    SELECT seq, set_id, slot, unnest(string_split(alts, ',')) AS item_id,
           generate_subscripts(string_split(alts, ','), 1) - 1 AS pos
    FROM slot_rows
  ) WHERE item_id <> ''
),
hits AS (SELECT DISTINCT c.probe, m.seq FROM comp c JOIN members m ON m.item_id = c.companion),
cand AS (SELECT h.probe, m.item_id, m.seq, m.slot, m.pos FROM hits h JOIN members m ON m.seq = h.seq),
firsts AS (
  SELECT probe, item_id, seq, slot, pos FROM cand
  QUALIFY row_number() OVER (PARTITION BY probe, item_id ORDER BY seq, slot, pos) = 1
),
ranked AS (
  SELECT probe, item_id, CAST(row_number() OVER (PARTITION BY probe ORDER BY seq, slot, pos) AS INTEGER) AS rank
  FROM firsts
),
lists AS (SELECT probe, list(item_id ORDER BY rank) AS items FROM ranked GROUP BY probe)
"""

# The chain above for the distinct test items, and for the probes chosen by substitution.
RETAIL_BASE_SQL = _RETAIL_CHAIN_SQL.replace("{probes}", "SELECT DISTINCT item_id AS probe FROM test_items")
SUBSTITUTED_BASE_SQL = _RETAIL_CHAIN_SQL.replace("{probes}", "SELECT DISTINCT probe FROM subst")

COLD_ITEMS_SQL = RETAIL_BASE_SQL + "SELECT seq, item_id FROM test_items WHERE item_id NOT IN (SELECT item_id FROM bought)"

WARM_ITEMS_SQL = RETAIL_BASE_SQL + "SELECT seq, item_id FROM test_items WHERE item_id IN (SELECT item_id FROM bought)"

ITEM_CATEGORY_SQL = RETAIL_BASE_SQL + """
SELECT t.seq, t.item_id, fc.category FROM test_items t LEFT JOIN first_cat fc ON fc.item_id = t.item_id
"""

CATEGORY_FIRST_WARM_ITEM_SQL = RETAIL_BASE_SQL + "SELECT category, item_id, seq FROM first_warm"

COLD_ITEM_SUBSTITUTION_SQL = RETAIL_BASE_SQL + "SELECT seq, label, probe, replaced FROM subst"

COLD_ITEM_REPORT_SQL = RETAIL_BASE_SQL + """
SELECT fc.category, count(*) AS items, count(b.item_id) AS warm, count(*) - count(b.item_id) AS cold
FROM first_cat fc LEFT JOIN bought b ON b.item_id = fc.item_id GROUP BY fc.category
"""

ITEM_BUYERS_SQL = RETAIL_BASE_SQL + """
SELECT p.probe, u.user_id, u.day, u.seq FROM probes p JOIN purchases u ON u.item_id = p.probe
"""

FIRST_BUYERS_SQL = RETAIL_BASE_SQL + "SELECT probe, n, seq, user_id, mmdd FROM kept"

SEASON_ANCHOR_SQL = RETAIL_BASE_SQL + "SELECT probe, buyers, anchor FROM anchors"

ITEM_SEASON_ALL_SQL = RETAIL_BASE_SQL + """
SELECT item_id, CAST(count(*) AS INTEGER) AS buyers, CAST(floor(sum(mmdd) / count(*)) AS INTEGER) AS anchor
FROM (SELECT item_id, mmdd FROM valid QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq) <= 1000)
GROUP BY item_id
"""

NEAREST_COMPANION_SQL = RETAIL_BASE_SQL + "SELECT probe, user_id, companion, distance, companion_seq FROM comp"

OUTFIT_MEMBERS_SQL = RETAIL_BASE_SQL + "SELECT seq, set_id, slot, pos, item_id FROM members"

MATCHING_SETS_SQL = RETAIL_BASE_SQL + """
SELECT DISTINCT c.probe, m.set_id FROM comp c JOIN members m ON m.item_id = c.companion
"""

RECOMMENDED_ITEMS_RANKED_SQL = RETAIL_BASE_SQL + "SELECT probe, item_id, rank FROM ranked"

OUTFIT_RECOMMENDATION_SQL = RETAIL_BASE_SQL + """
SELECT t.seq, t.item_id AS label, coalesce(l.items, CAST([] AS VARCHAR[])) AS items
FROM test_items t LEFT JOIN lists l ON l.probe = t.item_id
"""

OUTFIT_RECOMMENDATION_WITH_FALLBACK_SQL = SUBSTITUTED_BASE_SQL + """
SELECT s.seq, s.label, s.probe, coalesce(l.items, CAST([] AS VARCHAR[])) AS items
FROM subst s LEFT JOIN lists l ON l.probe = s.probe
"""

ZIP_LABELS_WITH_PROBES_SQL = RETAIL_BASE_SQL + """
, lab AS (SELECT row_number() OVER (ORDER BY seq) AS pos, item_id AS label FROM test_items),
prb AS (SELECT row_number() OVER (ORDER BY seq) - 1 AS pos, probe FROM subst)
SELECT lab.pos, label, probe FROM lab JOIN prb ON prb.pos = lab.pos
"""

CATEGORY_TOP_ITEMS_SQL = RETAIL_BASE_SQL + """
, counts AS (SELECT item_id, count(*) AS n FROM purchases GROUP BY item_id)
SELECT category, rank, item_id, n FROM (
  SELECT fc.category, c.item_id, c.n,
         CAST(row_number() OVER (PARTITION BY fc.category ORDER BY c.n DESC, c.item_id) AS INTEGER) AS rank
  FROM counts c JOIN first_cat fc ON fc.item_id = c.item_id WHERE fc.category IS NOT NULL
) WHERE rank <= 10
"""

PURCHASES_VALIDATE_SQL = """
SELECT seq, user_id, item_id, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day, CAST(substr(day, 5, 4) AS INTEGER) AS mmdd
FROM purchases
WHERE regexp_full_match(day, '[0-9]{8}') AND substr(day, 1, 4) <> '0000' AND try_strptime(day, '%Y%m%d') IS NOT NULL
"""
