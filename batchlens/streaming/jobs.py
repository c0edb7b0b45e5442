"""The incremental jobs: per-class daily swipes, subscriber traffic, word counts,
purchases per item and day, and newest cell values.

Each query function processes the rows that have arrived in its table and
returns the current result, which equals the batch job over the whole table.
``state`` names the folder that holds the current table and the job's progress:
a later call with the same folder goes on where the last one stopped, also after
a failure.  Without it, the job starts anew in a fresh folder below the
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.segment import load_lexicon, segment_words
from batchlens.operators.relational import count_by_key, sum_by_key
from batchlens.plans.cells import CELL, COLUMNS
from batchlens.plans.retail import VALID_DAY, valid_day_purchases
from batchlens.plans.traffic import COUNTERS, parse_traffic
from batchlens.plans.transit import parse_swipes
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table, stream_table
from batchlens.streaming.incremental import keep_current


def transit_class_day_count_stream(spark: SparkSession, root: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Per-class daily swipe counts kept current as swipe lines arrive."""
    parsed = parse_swipes(stream_table(spark, root, "transit_lines", max_files_per_trigger=max_files))
    counts = count_by_key(parsed.rows, ["class_tag", "day_key"])
    return keep_current(counts, 2, state or scratch_path(spark, "swipe-counts"), parsed.rejects)


def traffic_totals_stream(spark: SparkSession, root: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Per-subscriber traffic totals kept current as traffic lines arrive."""
    parsed = parse_traffic(stream_table(spark, root, "traffic_lines", max_files_per_trigger=max_files))
    totals = sum_by_key(parsed.rows, "subscriber", COUNTERS)
    return keep_current(totals, 1, state or scratch_path(spark, "traffic-totals"), parsed.rejects)


def word_count_stream(spark: SparkSession, root: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Word counts kept current as prose lines arrive; the lexicon is fixed."""
    words = segment_words(spark, F.col("line"), load_lexicon(read_table(spark, root, "lexicon")))
    lines = stream_table(spark, root, "prose_lines", max_files_per_trigger=max_files)
    counts = count_by_key(lines.select(F.explode(words).alias("word")), "word")
    return keep_current(counts, 1, state or scratch_path(spark, "word-counts"))


def purchase_item_day_counts_stream(spark: SparkSession, root: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Purchases per item and day (as written) kept current as purchases arrive."""
    purchases = stream_table(spark, root, "purchases", max_files_per_trigger=max_files)
    unreadable = ~F.coalesce(F.col("day").rlike(VALID_DAY), F.lit(False))
    rejects = purchases.where(unreadable).select("seq", "user_id", "item_id", "day", F.lit("day is not 8 digits").alias("reason"))
    counts = count_by_key(valid_day_purchases(purchases), ["item_id", "day"])
    return keep_current(counts, 2, state or scratch_path(spark, "purchase-counts"), rejects)


def cell_latest_stream(spark: SparkSession, root: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Newest value of every cell kept current as puts arrive, in whatever order."""
    puts = stream_table(spark, root, "cell_puts", max_files_per_trigger=max_files)
    newest = puts.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("newest"))
    return keep_current(newest, len(CELL), state or scratch_path(spark, "cell-latest")).select(*CELL, "newest.*").select(*COLUMNS)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

PURCHASE_ITEM_DAY_COUNTS_SQL = """
SELECT item_id, day, count(*) AS n FROM purchases WHERE regexp_full_match(day, '[0-9]{8}') GROUP BY item_id, day
"""
