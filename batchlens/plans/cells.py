"""Versioned cells: put, resolve newest values, get, scan and merge into current state.

A cell is ``(row_key, family, qualifier)``; every put stores one version of it,
``version`` being unique within a cell (epoch milliseconds).  The newest value
of a cell is the value at its largest version.  A retried put repeats a row
exactly, so it is stored once.

The table is a Parquet folder partitioned by family: a read of one family
prunes the others, and puts only ever append new files, never rewriting
stored cells.  Newest values are resolved on read with a per-cell
``row_number`` limit, which keeps one row per cell and task before its shuffle,
so a hot row key costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from batchlens.operators.relational import first_per_key
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table

CELL = ["row_key", "family", "qualifier"]
COLUMNS = [*CELL, "value", "version"]
CELL_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", StringType()),
        StructField("version", LongType()),
    ]
)
MS_PER_DAY = 86_400_000


def read_cells(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored cell versions of ``table``, or None before the first put."""
    try:
        return spark.read.schema(CELL_SCHEMA).parquet(table).select(*COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def put_cells(cells: DataFrame, table: str) -> None:
    """Store every new cell version of ``cells`` in ``table``, creating it on first use.

    Versions already stored, and repeats within ``cells``, are skipped, so
    putting the same rows again leaves the table unchanged.  Only the families
    and the range of versions that ``cells`` holds are read from the table.
    """
    spark = cells.sparkSession
    new = cells.select(*COLUMNS).dropDuplicates([*CELL, "version"])
    stored = read_cells(spark, table)
    if stored is not None:
        held = new.agg(F.collect_set("family").alias("families"), F.min("version").alias("low"), F.max("version").alias("high")).first()
        stored = stored.where(F.col("family").isin(held.families) & F.col("version").between(held.low, held.high))
        new = new.join(stored.select(*CELL, "version"), [*CELL, "version"], "left_anti")
    new.write.mode("append").partitionBy("family").parquet(table)


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per cell with the value and version of its largest version."""
    return first_per_key(cells, CELL, F.desc("version")).select(*COLUMNS)


def lookup_cells(cells: DataFrame, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, value`` for every key: the cell's newest value, NULL where it is missing."""
    column = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    newest = latest_cells(column).select("row_key", "value")
    return keys.select("row_key").join(newest, "row_key", "left")


def scan_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, value`` of every row holding the cell, newest values, in row-key order."""
    column = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return latest_cells(column).select("row_key", "value").orderBy("row_key")


def family_view(cells: DataFrame, family: str) -> DataFrame:
    """One row per row key with ``cells``: qualifier -> newest value within ``family``."""
    newest = latest_cells(cells.where(F.col("family") == family))
    return newest.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )


def merge_into_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """New current state: each cell's row is inserted, or replaced by a larger version."""
    merged = batch.select(*COLUMNS) if state is None else state.select(*COLUMNS).unionByName(batch.select(*COLUMNS))
    return latest_cells(merged)


# ---- queries -------------------------------------------------------------------------


def cell_put(spark: SparkSession, root: str) -> DataFrame:
    """Put all of ``cell_puts`` into a new table and read the stored versions back."""
    table = scratch_path(spark, "cells")
    put_cells(read_table(spark, root, "cell_puts"), table)
    return read_cells(spark, table)


def cell_latest(spark: SparkSession, root: str) -> DataFrame:
    """Every cell with its newest value and version."""
    return latest_cells(read_table(spark, root, "cell_puts"))


def cell_lookup(spark: SparkSession, root: str, family: str = "info", qualifier: str = "city") -> DataFrame:
    """The newest ``family:qualifier`` value of every row key, NULL where missing."""
    cells = read_table(spark, root, "cell_puts")
    return lookup_cells(cells, cells.select("row_key").distinct(), family, qualifier)


def cell_column_scan(spark: SparkSession, root: str, family: str = "info", qualifier: str = "age") -> DataFrame:
    """Newest ``family:qualifier`` values of every row holding the cell, in row-key order."""
    return scan_column(read_table(spark, root, "cell_puts"), family, qualifier)


def cell_family_wide_view(spark: SparkSession, root: str, family: str = "info") -> DataFrame:
    """One row per row key with the family's newest values as a map."""
    return family_view(read_table(spark, root, "cell_puts"), family)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

LATEST_CELLS_SQL = """
WITH latest AS (
  SELECT row_key, family, qualifier, value, version FROM cell_puts
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
)
"""

CELL_PUT_SQL = "SELECT DISTINCT row_key, family, qualifier, value, version FROM cell_puts"

CELL_LATEST_SQL = LATEST_CELLS_SQL + "SELECT * FROM latest"

CELL_LOOKUP_SQL = LATEST_CELLS_SQL + """
SELECT k.row_key, l.value FROM (SELECT DISTINCT row_key FROM cell_puts) k
LEFT JOIN latest l ON l.row_key = k.row_key AND l.family = 'info' AND l.qualifier = 'city'
"""

CELL_COLUMN_SCAN_SQL = LATEST_CELLS_SQL + """
SELECT row_key, value FROM latest WHERE family = 'info' AND qualifier = 'age' ORDER BY row_key
"""

CELL_FAMILY_WIDE_VIEW_SQL = LATEST_CELLS_SQL + """
SELECT row_key, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS cells
FROM latest WHERE family = 'info' GROUP BY row_key
"""
