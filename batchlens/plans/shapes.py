"""Rectangles: area and shape class, de-duplication by area, sorted per-shape output.

Input ``rect_lines(seq, line)``: ``length width`` separated by one space.  A line
is readable when it has at least two fields and both are 32-bit signed
integers; later fields are ignored, zero and negative sides are kept.  Areas
are 64-bit.  Shape 0 is a square, 1 any other rectangle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.fields import as_int32, field, split_fields
from batchlens.operators.positions import with_position
from batchlens.operators.relational import first_per_key
from batchlens.operators.validation import Parsed, split_valid, write_parsed, write_rejects
from batchlens.sources.tables import read_table
from batchlens.sources.text import write_partitioned


def classify(df: DataFrame, length: str = "length", width: str = "width") -> DataFrame:
    """Add ``area`` (64-bit product) and ``shape`` (0 square, 1 other)."""
    return df.withColumn("area", F.col(length).cast("long") * F.col(width).cast("long")).withColumn(
        "shape", F.when(F.col(length) == F.col(width), F.lit(0)).otherwise(F.lit(1))
    )


def parse_rectangles(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    f = split_fields("line", " ")
    tagged = lines.select(
        "seq", "line", F.size(f).alias("_n"), as_int32(field(f, 0)).alias("length"), as_int32(field(f, 1)).alias("width")
    )
    reason = (
        F.when(F.col("_n") < 2, F.lit("fewer than 2 fields"))
        .when(F.col("length").isNull(), F.lit("length is not a 32-bit integer"))
        .when(F.col("width").isNull(), F.lit("width is not a 32-bit integer"))
    )
    parsed = split_valid(tagged, reason, ["seq", "length", "width"], ["seq", "line"], on_error, "rectangle line")
    return Parsed(classify(parsed.rows), parsed.rejects)


def rectangles(spark: SparkSession, root: str) -> DataFrame:
    return parse_rectangles(read_table(spark, root, "rect_lines")).rows


def rectangle_classify(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Readable rectangles with area and shape class."""
    return parse_rectangles(read_table(spark, root, "rect_lines"), on_error).rows


def rectangle_distinct_area(spark: SparkSession, root: str) -> DataFrame:
    """One rectangle per (shape, area): the first in file order, ordered by shape then area."""
    first = first_per_key(rectangles(spark, root), ["shape", "area"], "seq")
    return first.select("shape", "area", "seq", "length", "width").orderBy("shape", "area")


def sort_by_shape(rects: DataFrame) -> DataFrame:
    """Position of each rectangle within its shape by area, ties by seq.

    The order is range-partitioned on (shape, area, seq), so the sort runs in
    many tasks although there are only two shapes.
    """
    return with_position(rects, ["area", "seq"], "pos", within="shape").select(
        "seq", "length", "width", "area", "shape", "pos"
    )


def rectangle_sort_by_shape(spark: SparkSession, root: str) -> DataFrame:
    """Every readable rectangle with its 1-based position within its shape."""
    return sort_by_shape(rectangles(spark, root))


def write_rectangle_sort_by_shape(spark: SparkSession, root: str, out: str, quarantine: str, mode: str = "error") -> None:
    """Write ``length width`` lines to ``out/shape=0`` and ``out/shape=1``, each in area order."""
    parsed = parse_rectangles(read_table(spark, root, "rect_lines"))
    write_rejects(parsed.rejects, quarantine, mode)
    line = F.concat_ws(" ", F.col("length").cast("string"), F.col("width").cast("string"))
    write_partitioned(parsed.rows, out, line, "shape", ["area", "seq"], mode=mode)


def write_rectangle_classify(
    spark: SparkSession, root: str, out: str, quarantine: str, on_error: str = "quarantine", mode: str = "error"
) -> None:
    """Store readable rectangle lines as a typed Parquet table; unreadable ones go to ``quarantine``
    (``on_error="quarantine"``) or fail the job (``on_error="fail"``)."""
    write_parsed(parse_rectangles(read_table(spark, root, "rect_lines"), on_error), out, quarantine, mode)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

READABLE_RECTANGLES_SQL = """
WITH split_lines AS (SELECT seq, string_split(line, ' ') AS f FROM rect_lines),
parsed AS (
  SELECT seq, TRY_CAST(f[1] AS INTEGER) AS length, TRY_CAST(f[2] AS INTEGER) AS width FROM split_lines
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
),
rects AS (
  SELECT seq, length, width, CAST(length AS BIGINT) * width AS area,
         CAST(CASE WHEN length = width THEN 0 ELSE 1 END AS INTEGER) AS shape
  FROM parsed WHERE length IS NOT NULL AND width IS NOT NULL
)
"""

CLASSIFIED_RECTANGLES_SQL = READABLE_RECTANGLES_SQL + "SELECT seq, length, width, area, shape FROM rects"

DISTINCT_AREA_SQL = READABLE_RECTANGLES_SQL + """
SELECT shape, area, min(seq) AS seq, arg_min(length, seq) AS length, arg_min(width, seq) AS width
FROM rects GROUP BY shape, area ORDER BY shape, area
"""

SORT_BY_SHAPE_SQL = READABLE_RECTANGLES_SQL + """
SELECT seq, length, width, area, shape, row_number() OVER (PARTITION BY shape ORDER BY area, seq) AS pos FROM rects
"""
