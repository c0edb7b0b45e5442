"""Weighted terms: sum weights per term and rank terms by their totals.

Input ``term_lines(seq, line)``: ``term;weight``.  A line is readable when it has
at least two ``;`` fields and f1 is a 32-bit signed decimal integer (optional
sign, ASCII digits, no spaces); later fields are ignored.  Terms stay exactly
as written: case, inner and trailing spaces all count and a term may be empty.
Totals are 64-bit, so they never wrap and negative weights subtract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.fields import as_int32, field, split_fields
from batchlens.operators.positions import with_position
from batchlens.operators.relational import top_k
from batchlens.operators.validation import Parsed, split_valid, write_parsed, write_rejects
from batchlens.sources.tables import read_table
from batchlens.sources.text import write_delimited



def rank_order() -> list:
    """Largest total first, ties by term in code-point order."""
    return [F.desc("total"), F.asc("term")]


def parse_terms(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    f = split_fields("line", ";")
    tagged = lines.select(
        "seq", "line", F.size(f).alias("_n"), field(f, 0).alias("term"), as_int32(field(f, 1)).alias("weight")
    )
    reason = F.when(F.col("_n") < 2, F.lit("no ';'")).when(
        F.col("weight").isNull(), F.lit("weight is not a 32-bit integer")
    )
    return split_valid(tagged, reason, ["seq", "term", "weight"], ["seq", "line"], on_error, "term line")


def totals_of(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("term").agg(F.sum(F.col("weight").cast("long")).alias("total"))


def term_parse(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Readable term lines as ``seq, term, weight``."""
    return parse_terms(read_table(spark, root, "term_lines"), on_error).rows


def term_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed weight of every term: the first stage of the ranking job."""
    return totals_of(parse_terms(read_table(spark, root, "term_lines")).rows)


def write_term_totals(spark: SparkSession, root: str, out: str, mode: str = "error") -> None:
    """Write the intermediate ``total<TAB>term`` lines."""
    write_delimited(term_totals(spark, root), out, ["total", "term"], "term", mode=mode)


def rank_terms(totals: DataFrame) -> DataFrame:
    """All terms by total, largest first, ties by term; rank is the 1-based position."""
    return with_position(totals, rank_order(), "rank").select("term", "total", "rank")


def term_weight_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every term with its total and rank, largest total first."""
    return rank_terms(term_totals(spark, root))


def write_term_weight_ranking(spark: SparkSession, root: str, out: str, quarantine: str, mode: str = "error") -> None:
    """Write ``term<TAB>total`` lines in rank order, and unreadable lines to ``quarantine``."""
    parsed = parse_terms(read_table(spark, root, "term_lines"))
    write_rejects(parsed.rejects, quarantine, mode)
    write_delimited(rank_terms(totals_of(parsed.rows)), out, ["term", "total"], "rank", mode=mode)


def term_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` terms with the largest totals, ranked 1..k (the head of the full ranking)."""
    ranked = top_k(term_totals(spark, root), rank_order(), k, rank_type="long")
    return ranked.select("rank", "term", "total")


def write_term_parse(
    spark: SparkSession, root: str, out: str, quarantine: str, on_error: str = "quarantine", mode: str = "error"
) -> None:
    """Store readable term lines as a typed Parquet table; unreadable ones go to ``quarantine``
    (``on_error="quarantine"``) or fail the job (``on_error="fail"``)."""
    write_parsed(parse_terms(read_table(spark, root, "term_lines"), on_error), out, quarantine, mode)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

READABLE_TERMS_SQL = """
WITH split_lines AS (SELECT seq, line, string_split(line, ';') AS f FROM term_lines),
terms AS (
  SELECT seq, f[1] AS term, TRY_CAST(f[2] AS INTEGER) AS weight FROM split_lines
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
),
totals AS (SELECT term, sum(weight)::BIGINT AS total FROM terms GROUP BY term)
"""

PARSED_TERMS_SQL = READABLE_TERMS_SQL + "SELECT seq, term, weight FROM terms"

TERM_TOTALS_SQL = READABLE_TERMS_SQL + "SELECT term, total FROM totals"

TERM_RANKING_SQL = READABLE_TERMS_SQL + """
SELECT term, total, row_number() OVER (ORDER BY total DESC, term) AS rank FROM totals
"""

TERM_TOP_K_SQL = READABLE_TERMS_SQL + """
SELECT row_number() OVER (ORDER BY total DESC, term) AS rank, term, total FROM totals QUALIFY rank <= 100
"""
