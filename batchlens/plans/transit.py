"""Bus card swipes: parse, filter, count per day, hour and route.

Input ``transit_lines(seq, src, line)``: one comma-separated swipe per line with
fields f0 record id, f1 route, f2 terminal, f3 card, f4 day key ``yyyyMMdd``,
f5 hour key ``yyyyMMddHH``, f6 fare, f7 class tag.  A line is readable when it
has at least 8 fields and f4 and f5 are 1 to 18 ASCII digits; file headers and
everything else go to quarantine.  Keys become numbers (leading zeros vanish);
text fields stay exactly as written, so the class tags ``04`` and `` 4`` differ
from ``4``.

Every count is a partial hash aggregate before its shuffle, so skewed routes
and hours shrink to one row per key and task before any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.fields import as_long, digits_1_to_18, field, reason_unless, split_fields
from batchlens.operators.relational import count_by_key, filter_equals, filter_suffix, first_per_key
from batchlens.operators.validation import Parsed, split_valid, write_parsed, write_rejects
from batchlens.sources.tables import read_table
from batchlens.sources.text import write_delimited, write_lines

# A readable swipe line as one pattern: four fields, the day and hour keys as 1 to 18
# digits, two more fields, then anything.
READABLE_SWIPE = r"(?s)^(?:[^,]*,){4}[0-9]{1,18},[0-9]{1,18},[^,]*,[^,]*(?:,.*)?\z"

SWIPE_COLUMNS = ["seq", "src", "route", "terminal", "card", "day_key", "hour_key", "class_tag"]


def parse_swipes(lines: DataFrame, on_error: str = "quarantine", keep_line: bool = False) -> Parsed:
    """Typed swipes from raw lines; ``keep_line`` also keeps the raw text and f5 as written."""
    f = split_fields("line", ",")
    tagged = lines.select(
        "seq",
        "src",
        "line",
        f.alias("_f"),
    ).select(
        "seq",
        "src",
        "line",
        field(F.col("_f"), 1).alias("route"),
        field(F.col("_f"), 2).alias("terminal"),
        field(F.col("_f"), 3).alias("card"),
        field(F.col("_f"), 4).alias("_day"),
        field(F.col("_f"), 5).alias("hour_text"),
        field(F.col("_f"), 7).alias("class_tag"),
        F.size("_f").alias("_n"),
    )
    reason = reason_unless(
        F.col("line").rlike(READABLE_SWIPE),
        F.when(F.col("_n") < 8, F.lit("fewer than 8 fields"))
        .when(~digits_1_to_18(F.col("_day")), F.lit("day key is not 1 to 18 digits"))
        .when(~digits_1_to_18(F.col("hour_text")), F.lit("hour key is not 1 to 18 digits")),
    )
    row_columns = [
        "seq",
        "src",
        "route",
        "terminal",
        "card",
        as_long(F.col("_day")).alias("day_key"),
        as_long(F.col("hour_text")).alias("hour_key"),
        "class_tag",
    ]
    if keep_line:
        row_columns += ["line", "hour_text"]
    return split_valid(tagged, reason, row_columns, ["seq", "src", "line"], on_error, "swipe line")


def swipes(spark: SparkSession, root: str, keep_line: bool = False) -> DataFrame:
    return parse_swipes(read_table(spark, root, "transit_lines"), keep_line=keep_line).rows


# ---- queries -------------------------------------------------------------------------


def transit_parse(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Readable swipes as typed rows; unreadable lines are left out (see :func:`parse_swipes`)."""
    return parse_swipes(read_table(spark, root, "transit_lines"), on_error).rows


def transit_class_filter(spark: SparkSession, root: str, tag: str = "4") -> DataFrame:
    """Readable lines whose class tag equals ``tag`` as exact text."""
    return filter_equals(swipes(spark, root, keep_line=True), "class_tag", tag).select("seq", "line")


def transit_hour_suffix_filter(spark: SparkSession, root: str, suffix: str = "07") -> DataFrame:
    """Readable lines whose hour key, as written, ends with ``suffix``."""
    return filter_suffix(swipes(spark, root, keep_line=True), "hour_text", suffix).select("seq", "line", "hour_key")


def class_day_counts(parsed: DataFrame, tag: str) -> DataFrame:
    """Lines of one class per numeric day key, in day order."""
    chosen = filter_equals(parsed, "class_tag", tag)
    return count_by_key(chosen, ["class_tag", "day_key"]).orderBy("day_key")


def transit_class_day_count(spark: SparkSession, root: str, tag: str = "1") -> DataFrame:
    """Count one class's readable lines per day key, in day order."""
    return class_day_counts(swipes(spark, root), tag)


def write_transit_class_day_count(
    spark: SparkSession, root: str, out: str, quarantine: str, tag: str = "1", mode: str = "error"
) -> None:
    """Write ``tag<TAB>day_key<TAB>n`` lines in day order and the unreadable lines to ``quarantine``."""
    parsed = parse_swipes(read_table(spark, root, "transit_lines"))
    write_rejects(parsed.rejects, quarantine, mode)
    write_delimited(class_day_counts(parsed.rows, tag), out, ["class_tag", "day_key", "n"], "day_key", mode=mode)


def transit_first_line_per_day(spark: SparkSession, root: str, tag: str = "1") -> DataFrame:
    """For one class, the lowest-seq readable line of every day key, in day order."""
    chosen = filter_equals(swipes(spark, root, keep_line=True), "class_tag", tag)
    return first_per_key(chosen, "day_key", "seq").select("day_key", "seq", "line").orderBy("day_key")


def write_transit_first_line_per_day(spark: SparkSession, root: str, out: str, tag: str = "1", mode: str = "error") -> None:
    """Write the kept lines as text, one per day, in day order."""
    write_lines(transit_first_line_per_day(spark, root, tag), out, "line", "day_key", mode=mode)


def transit_hour07_count(spark: SparkSession, root: str, suffix: str = "07") -> DataFrame:
    """Readable lines per whole hour key, for hour keys whose text ends with ``suffix``."""
    chosen = filter_suffix(swipes(spark, root, keep_line=True), "hour_text", suffix)
    return count_by_key(chosen, "hour_key").orderBy("hour_key")


def write_transit_hour07_count(spark: SparkSession, root: str, out: str, suffix: str = "07", mode: str = "error") -> None:
    """Write ``hour_key<TAB>n`` lines in key order."""
    write_delimited(transit_hour07_count(spark, root, suffix), out, ["hour_key", "n"], "hour_key", mode=mode)


def transit_all_class_day_count(spark: SparkSession, root: str) -> DataFrame:
    """Readable lines per (class tag, day key) for every class at once."""
    return count_by_key(swipes(spark, root), ["class_tag", "day_key"])


def transit_route_day_count(spark: SparkSession, root: str) -> DataFrame:
    """Readable lines per (route, day key), all classes together."""
    return count_by_key(swipes(spark, root), ["route", "day_key"])


def transit_hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Readable lines per class and hour of day (hour key mod 100), over all days."""
    rows = swipes(spark, root).withColumn("hour", F.col("hour_key") % 100)
    return count_by_key(rows, ["class_tag", "hour"])


def transit_peak_hour_per_route(spark: SparkSession, root: str) -> DataFrame:
    """Each route's busiest hour of day (ties: smallest hour), its count and the route total.

    Counting per (route, hour) first leaves at most 100 rows per route, so the
    per-route pick and total run over a tiny table.
    """
    per_hour = count_by_key(swipes(spark, root).withColumn("hour", F.col("hour_key") % 100), ["route", "hour"])
    best = per_hour.groupBy("route").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hour"))).alias("_best"),
        F.sum("n").alias("total"),
    )
    return best.select("route", F.col("_best.hour").alias("hour"), (-F.col("_best.neg_n")).alias("n"), "total")


def transit_distinct_cards_approx(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct cards per (route, day key), from mergeable HyperLogLog++ sketches.

    ``rsd=0.02`` keeps estimates within 5% of the truth with 95% confidence;
    small groups are counted almost exactly by the sketch's sparse mode.
    """
    return swipes(spark, root).groupBy("route", "day_key").agg(
        F.approx_count_distinct("card", rsd).alias("cards")
    )


def late_lines(parsed: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """Readable lines whose day key is earlier than the largest day key read before them in
    the same file: ``seq, src, day_key, latest_day`` (the largest earlier day key).

    A file's running maximum is split so that no file, however large, lands in
    one task: lines fall into blocks of ``block_lines`` consecutive seq values;
    the maximum of every earlier block comes from a window over one row per
    block, and the maximum within a block from a window over at most
    ``block_lines`` rows.
    """
    rows = parsed.select("seq", "src", "day_key").withColumn("_block", F.floor(F.col("seq") / F.lit(block_lines)))
    block_max = rows.groupBy("src", "_block").agg(F.max("day_key").alias("_bmax"))
    earlier_blocks = Window.partitionBy("src").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("src", "_block", F.max("_bmax").over(earlier_blocks).alias("_before_block"))
    earlier_in_block = Window.partitionBy("src", "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn("_in_block", F.max("day_key").over(earlier_in_block)).join(prefix, ["src", "_block"])
    latest = F.greatest(F.col("_before_block"), F.col("_in_block"))
    return marked.where(F.col("day_key") < latest).select("seq", "src", "day_key", latest.alias("latest_day"))


def transit_late_lines(spark: SparkSession, root: str, block_lines: int = 100_000) -> DataFrame:
    """Swipe lines that arrived late: their day precedes a day already read in the same file."""
    return late_lines(swipes(spark, root), block_lines)


def write_transit_parse(
    spark: SparkSession, root: str, out: str, quarantine: str, on_error: str = "quarantine", mode: str = "error"
) -> None:
    """Store readable swipe lines as a typed Parquet table; unreadable ones go to ``quarantine``
    (``on_error="quarantine"``) or fail the job (``on_error="fail"``)."""
    write_parsed(parse_swipes(read_table(spark, root, "transit_lines"), on_error), out, quarantine, mode)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

READABLE_SWIPES_SQL = """
WITH split_lines AS (
  SELECT seq, src, line, string_split(line, ',') AS f FROM transit_lines
), swipes AS (
  SELECT seq, src, line, f[2] AS route, f[3] AS terminal, f[4] AS card,
         TRY_CAST(f[5] AS BIGINT) AS day_key, TRY_CAST(f[6] AS BIGINT) AS hour_key,
         f[6] AS hour_text, f[8] AS class_tag
  FROM split_lines
  WHERE len(f) >= 8
    AND regexp_full_match(f[5], '[0-9]{1,18}')
    AND regexp_full_match(f[6], '[0-9]{1,18}')
)
"""

PARSED_SWIPES_SQL = READABLE_SWIPES_SQL + """
SELECT seq, src, route, terminal, card, day_key, hour_key, class_tag FROM swipes
"""

CLASS_FILTER_SQL = READABLE_SWIPES_SQL + "SELECT seq, line FROM swipes WHERE class_tag = '4'"

HOUR_SUFFIX_FILTER_SQL = READABLE_SWIPES_SQL + "SELECT seq, line, hour_key FROM swipes WHERE suffix(hour_text, '07')"

CLASS_DAY_COUNT_SQL = READABLE_SWIPES_SQL + """
SELECT class_tag, day_key, count(*) AS n FROM swipes WHERE class_tag = '1'
GROUP BY class_tag, day_key ORDER BY day_key
"""

FIRST_LINE_PER_DAY_SQL = READABLE_SWIPES_SQL + """
SELECT day_key, min(seq) AS seq, arg_min(line, seq) AS line FROM swipes WHERE class_tag = '1'
GROUP BY day_key ORDER BY day_key
"""

HOUR07_COUNT_SQL = READABLE_SWIPES_SQL + """
SELECT hour_key, count(*) AS n FROM swipes WHERE suffix(hour_text, '07') GROUP BY hour_key ORDER BY hour_key
"""

ALL_CLASS_DAY_COUNT_SQL = READABLE_SWIPES_SQL + """
SELECT class_tag, day_key, count(*) AS n FROM swipes GROUP BY class_tag, day_key
"""

ROUTE_DAY_COUNT_SQL = READABLE_SWIPES_SQL + """
SELECT route, day_key, count(*) AS n FROM swipes GROUP BY route, day_key
"""

HOUR_OF_DAY_PROFILE_SQL = READABLE_SWIPES_SQL + """
SELECT class_tag, hour_key % 100 AS hour, count(*) AS n FROM swipes GROUP BY class_tag, hour_key % 100
"""

PEAK_HOUR_PER_ROUTE_SQL = READABLE_SWIPES_SQL + """
, per_hour AS (SELECT route, hour_key % 100 AS hour, count(*) AS n FROM swipes GROUP BY 1, 2)
SELECT route, arg_min(hour, (-n, hour)) AS hour, max(n) AS n, sum(n)::BIGINT AS total
FROM per_hour GROUP BY route
"""

LATE_LINES_SQL = READABLE_SWIPES_SQL + """
SELECT seq, src, day_key, latest_day FROM (
  SELECT seq, src, day_key,
         max(day_key) OVER (PARTITION BY src ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_day
  FROM swipes
) WHERE day_key < latest_day
"""
