"""Mobile data records: per-subscriber, per-category and per-day traffic totals.

Input ``traffic_lines(seq, src, line)``: fields separated by single spaces (two
spaces in a row give an empty field): f0 epoch milliseconds, f1 subscriber, f2
device, f3 address, f4 host, f5 traffic category, f6 packets up, f7 packets
down, f8 bytes up, f9 bytes down, f10 status.  A line is readable when it has
at least 10 fields and f6 to f9 are 1 to 18 ASCII digits.  Sums are 64-bit.

A few subscribers own most lines; every total is a partial aggregate before
its shuffle, so such a subscriber shrinks to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.fields import as_long, digits_1_to_18, field, reason_unless, split_fields
from batchlens.operators.relational import sum_by_key, top_k
from batchlens.operators.validation import Parsed, split_valid, write_parsed, write_rejects
from batchlens.sources.tables import read_table
from batchlens.sources.text import write_delimited

COUNTERS = ["up_packets", "down_packets", "up_bytes", "down_bytes"]
# A readable traffic line as one pattern: six fields, four counters of 1 to 18
# digits, then anything.
READABLE_RECORD = r"(?s)^(?:[^ ]* ){6}[0-9]{1,18} [0-9]{1,18} [0-9]{1,18} [0-9]{1,18}(?: .*)?\z"
MS_PER_DAY = 86_400_000
# Largest epoch day a DATE can hold as a 32-bit day number.
MAX_EPOCH_DAY = 2_147_483_647
# Idle time after which a subscriber's next record starts a new session.
SESSION_GAP_MS = 1_800_000


def parse_traffic(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Typed traffic records: subscriber, host, category, the four counters and f0 as epoch ms."""
    f = split_fields("line", " ")
    tagged = lines.select("seq", "src", "line", f.alias("_f")).select(
        "seq",
        "src",
        "line",
        F.size("_f").alias("_n"),
        field(F.col("_f"), 0).alias("_ms"),
        field(F.col("_f"), 1).alias("subscriber"),
        field(F.col("_f"), 4).alias("host"),
        field(F.col("_f"), 5).alias("category"),
        *[field(F.col("_f"), 6 + i).alias(f"_{name}") for i, name in enumerate(COUNTERS)],
        field(F.col("_f"), 10).alias("status"),
    )
    diagnosis = F.when(F.col("_n") < 10, F.lit("fewer than 10 fields"))
    for name in COUNTERS:
        diagnosis = diagnosis.when(~digits_1_to_18(F.col(f"_{name}")), F.lit(f"{name} is not 1 to 18 digits"))
    reason = reason_unless(F.col("line").rlike(READABLE_RECORD), diagnosis)
    row_columns = [
        "seq",
        "src",
        "subscriber",
        "host",
        "category",
        *[as_long(F.col(f"_{name}")).alias(name) for name in COUNTERS],
        as_long(F.col("_ms")).alias("epoch_ms"),
        "status",
    ]
    return split_valid(tagged, reason, row_columns, ["seq", "src", "line"], on_error, "traffic line")


def records(spark: SparkSession, root: str) -> DataFrame:
    return parse_traffic(read_table(spark, root, "traffic_lines")).rows


def traffic_parse(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Readable traffic lines as typed rows."""
    return parse_traffic(read_table(spark, root, "traffic_lines"), on_error).rows.drop("epoch_ms", "status")


def subscriber_totals(rows: DataFrame) -> DataFrame:
    return sum_by_key(rows, "subscriber", COUNTERS)


def traffic_subscriber_totals(spark: SparkSession, root: str) -> DataFrame:
    """Packets and bytes, up and down, per subscriber, in subscriber order."""
    return subscriber_totals(records(spark, root)).orderBy("subscriber")


def write_traffic_subscriber_totals(
    spark: SparkSession, root: str, out: str, quarantine: str, mode: str = "error"
) -> None:
    """Write ``subscriber<TAB>up_packets<TAB>down_packets<TAB>up_bytes<TAB>down_bytes`` lines."""
    parsed = parse_traffic(read_table(spark, root, "traffic_lines"))
    write_rejects(parsed.rejects, quarantine, mode)
    write_delimited(subscriber_totals(parsed.rows), out, ["subscriber", *COUNTERS], "subscriber", mode=mode)


def traffic_top_subscribers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` subscribers with most bytes moved (ties by subscriber), ranked 1..k."""
    totals = records(spark, root).groupBy("subscriber").agg(
        F.sum(F.col("up_bytes") + F.col("down_bytes")).alias("total_bytes")
    )
    ranked = top_k(totals, [F.desc("total_bytes"), F.asc("subscriber")], k)
    return ranked.select("rank", "subscriber", "total_bytes")


def traffic_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Line count and the four counter sums per traffic category (empty is its own category)."""
    return records(spark, root).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in COUNTERS]
    )


def dated(rows: DataFrame) -> DataFrame:
    """Records with a readable f0, with ``day`` = its UTC calendar date; NULL if no date reaches that far."""
    day_number = F.expr(f"epoch_ms div {MS_PER_DAY}")
    day = F.when(day_number <= MAX_EPOCH_DAY, F.date_from_unix_date(F.least(day_number, F.lit(MAX_EPOCH_DAY)).cast("int")))
    return rows.where("epoch_ms is not null").withColumn("day", day)


def traffic_daily_subscriber_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes up and down per subscriber and UTC calendar day of f0 (lines with a readable f0)."""
    return dated(records(spark, root)).groupBy("subscriber", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up_bytes").alias("up_bytes"), F.sum("down_bytes").alias("down_bytes")
    )


def traffic_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and bytes moved (up plus down) per UTC day and status code f10.

    Lines with a readable f0 count; a line without f10 has a NULL status.  Watching
    error statuses next to the traffic totals shows days when records go bad.
    """
    return dated(records(spark, root)).groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("up_bytes") + F.col("down_bytes")).alias("bytes")
    )


def sessions(rows: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each subscriber: records with a readable f0, none more than ``gap_ms`` after the one before.

    Records of one time slot as long as the gap always share a session, so each slot is summed up
    before its subscriber's slots are put in order: even the busiest subscriber has few of them.
    """
    slots = rows.where("epoch_ms is not null").groupBy("subscriber", F.expr(f"epoch_ms div {gap_ms}").alias("slot")).agg(
        F.min("epoch_ms").alias("start_ms"),
        F.max("epoch_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("up_bytes") + F.col("down_bytes")).alias("bytes"),
    )
    in_order = Window.partitionBy("subscriber").orderBy("slot")
    idle = slots.withColumn("idle", F.col("start_ms") - F.lag("end_ms").over(in_order))
    numbered = idle.withColumn("session", F.count_if(F.col("idle") > gap_ms).over(in_order))
    return numbered.groupBy("subscriber", "session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")
    ).drop("session")


def traffic_sessions(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Start, end, lines and bytes of every subscriber's sessions, separated by idle time."""
    return sessions(records(spark, root), gap_ms)


def traffic_bytes_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of bytes down per record, per category.

    Uses Spark's mergeable quantile sketch; ``accuracy`` bounds the rank error
    by ``N / accuracy`` lines, well inside one percent of each category.
    """
    q = F.percentile_approx("down_bytes", [0.5, 0.9, 0.99], accuracy)
    per = records(spark, root).groupBy("category").agg(q.alias("_q"))
    return per.select("category", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def write_traffic_parse(
    spark: SparkSession, root: str, out: str, quarantine: str, on_error: str = "quarantine", mode: str = "error"
) -> None:
    """Store readable traffic lines as a typed Parquet table; unreadable ones go to ``quarantine``
    (``on_error="quarantine"``) or fail the job (``on_error="fail"``)."""
    write_parsed(parse_traffic(read_table(spark, root, "traffic_lines"), on_error), out, quarantine, mode)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

READABLE_TRAFFIC_SQL = """
WITH split_lines AS (
  SELECT seq, src, line, string_split(line, ' ') AS f FROM traffic_lines
), records AS (
  SELECT seq, src, f[1] AS ms_text, f[2] AS subscriber, f[5] AS host, f[6] AS category,
         TRY_CAST(f[7] AS BIGINT) AS up_packets, TRY_CAST(f[8] AS BIGINT) AS down_packets,
         TRY_CAST(f[9] AS BIGINT) AS up_bytes, TRY_CAST(f[10] AS BIGINT) AS down_bytes, f[11] AS status
  FROM split_lines
  WHERE len(f) >= 10
    AND regexp_full_match(f[7], '[0-9]{1,18}') AND regexp_full_match(f[8], '[0-9]{1,18}')
    AND regexp_full_match(f[9], '[0-9]{1,18}') AND regexp_full_match(f[10], '[0-9]{1,18}')
)
"""

PARSED_TRAFFIC_SQL = READABLE_TRAFFIC_SQL + """
SELECT seq, src, subscriber, host, category, up_packets, down_packets, up_bytes, down_bytes FROM records
"""

SUBSCRIBER_TOTALS_SQL = READABLE_TRAFFIC_SQL + """
SELECT subscriber, sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM records GROUP BY subscriber ORDER BY subscriber
"""

TOP_SUBSCRIBERS_SQL = READABLE_TRAFFIC_SQL + """
, totals AS (SELECT subscriber, sum(up_bytes + down_bytes)::BIGINT AS total_bytes FROM records GROUP BY subscriber)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, subscriber) AS INTEGER) AS rank, subscriber, total_bytes
FROM totals QUALIFY rank <= 100
"""

CATEGORY_TOTALS_SQL = READABLE_TRAFFIC_SQL + """
SELECT category, count(*) AS lines, sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM records GROUP BY category
"""

DAILY_SUBSCRIBER_TOTALS_SQL = READABLE_TRAFFIC_SQL + """
SELECT subscriber, CAST(DATE '1970-01-01' + CAST(floor(CAST(ms_text AS BIGINT) / 86400000) AS INTEGER) AS DATE) AS day,
       count(*) AS lines, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM records WHERE regexp_full_match(ms_text, '[0-9]{1,18}')
GROUP BY 1, 2
"""

STATUS_COUNTS_SQL = READABLE_TRAFFIC_SQL + """
SELECT CAST(DATE '1970-01-01' + CAST(floor(CAST(ms_text AS BIGINT) / 86400000) AS INTEGER) AS DATE) AS day, status,
       count(*) AS lines, sum(up_bytes + down_bytes)::BIGINT AS bytes
FROM records WHERE regexp_full_match(ms_text, '[0-9]{1,18}')
GROUP BY 1, 2
"""

SESSIONS_SQL = READABLE_TRAFFIC_SQL + """
, timed AS (
  SELECT subscriber, CAST(ms_text AS BIGINT) AS ms, up_bytes + down_bytes AS bytes
  FROM records WHERE regexp_full_match(ms_text, '[0-9]{1,18}')
), marked AS (
  SELECT *, CAST(ms - lag(ms) OVER (PARTITION BY subscriber ORDER BY ms) > 1800000 AS INTEGER) AS begins FROM timed
), numbered AS (
  SELECT *, coalesce(sum(begins) OVER (PARTITION BY subscriber ORDER BY ms), 0) AS session FROM marked
)
SELECT subscriber, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS lines, sum(bytes)::BIGINT AS bytes
FROM numbered GROUP BY subscriber, session
"""
