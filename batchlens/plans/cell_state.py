"""Current cells in hash buckets: merge puts into few of them, fetch keys from few of them.

The table is a folder ``<table>/generation=<n>/bucket=<b>-of-<m>``.  A merge
writes the next generation, with only the buckets that its puts fall into; a
bucket's newest generation is its current content.  So a merge never touches
files that a reader may hold, old generations can be removed whenever no reader
needs them, and nothing is lost if a merge breaks off: each bucket is one file
that is either there or not, and merging the same puts again completes it.

Buckets are sorted by row key and have Bloom filters on it.  A fetch opens only
the buckets that its keys hash to, and skips the row groups and pages in them that
can't hold one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.relational import first_per_key
from batchlens.plans.cells import CELL, CELL_SCHEMA, COLUMNS, MS_PER_DAY
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table

#: Buckets of a new table.  Choose so many that one bucket's cells fit into a task.
BUCKETS = 8
#: Bytes of a row group, the unit that a fetch can skip.
ROW_GROUP_BYTES = 8 << 20

_PLACE = re.compile(r"^(.*/generation=(\d+)/bucket=(\d+)-of-(\d+))/[^/]+$")


def bucket_of(row_key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(row_key), F.lit(buckets)).cast("int")


class CellState:
    """The current cells of ``table``, a folder that this class writes alone."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = BUCKETS):
        """Open the table; ``buckets`` counts only for a new one."""
        self.spark, self.table, self.buckets, self.generation = spark, table, buckets, 0
        self.places: dict[int, str] = {}
        try:
            files = spark.read.schema(CELL_SCHEMA).parquet(table).inputFiles()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            files = []
        found = sorted((int(m[2]), int(m[3]), int(m[4]), m[1]) for m in map(_PLACE.match, files) if m)
        for self.generation, bucket, self.buckets, place in found:
            self.places[bucket] = place

    def read(self, wanted: Sequence[int] | None = None) -> DataFrame:
        """Current cells, of all buckets or of those wanted."""
        places = [p for b, p in sorted(self.places.items()) if wanted is None or b in wanted]
        if not places:
            return self.spark.createDataFrame([], CELL_SCHEMA)
        return self.spark.read.schema(CELL_SCHEMA).parquet(*places)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(bucket_of(F.col("row_key"), self.buckets)).distinct().collect())

    def merge(self, puts: DataFrame, touched: Sequence[int] | None = None) -> list[int]:
        """Insert each put's cell, or replace it if the put is newer, and return the buckets that were rewritten.

        Old and repeated puts change no cell.  ``touched`` may name the puts' buckets if they are known.
        """
        touched = self.buckets_of(puts) if touched is None else touched
        if not touched:
            return []
        name = F.concat(bucket_of(F.col("row_key"), self.buckets).cast("string"), F.lit(f"-of-{self.buckets}"))
        both = self.read(touched).unionByName(puts.select(*COLUMNS)).withColumn("bucket", name)
        merged = first_per_key(both.repartition(len(touched), "bucket"), ["bucket", *CELL], F.desc("version"))  # one shuffle for both, sorted by row key
        folder = f"{self.table}/generation={self.generation + 1}"
        (
            merged.write.partitionBy("bucket")
            .option("parquet.bloom.filter.enabled#row_key", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
            .option("parquet.block.size", ROW_GROUP_BYTES).option("maxRecordsPerFile", 0).parquet(folder)
        )
        self.generation += 1
        self.places.update({b: f"{folder}/bucket={b}-of-{self.buckets}" for b in touched})
        return list(touched)

    def get(self, keys: Sequence[str]) -> DataFrame:
        """All current cells of a few row keys; keys without cells give no row."""
        if not keys:
            return self.read([])
        wanted = self.buckets_of(self.spark.createDataFrame([(k,) for k in keys], "row_key string"))
        return self.read(wanted).where(reduce(or_, (F.col("row_key") == k for k in sorted(set(keys)))))


def merge_by_day(puts: DataFrame, state: CellState) -> None:
    """Merge puts into the state one UTC day of ``version`` at a time, in day order.

    The puts are first staged by day, so each merge reads only its own day.
    """
    spark, path = puts.sparkSession, scratch_path(puts.sparkSession, "puts-by-day")
    by_day = puts.select(*COLUMNS).withColumn("day", F.expr(f"version div {MS_PER_DAY}"))
    by_day.repartitionByRange("day", "version").write.partitionBy("day").parquet(path)
    staged = spark.read.parquet(path)
    touched: dict[int, list[int]] = {}
    for day, bucket in staged.select("day", bucket_of(F.col("row_key"), state.buckets)).distinct().collect():
        touched.setdefault(day, []).append(bucket)
    for day in sorted(touched):
        state.merge(staged.where(F.col("day") == day), touched[day])


def cell_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the puts day by day into a table of current cells and return its final state."""
    state = CellState(spark, scratch_path(spark, "cell-state"))
    merge_by_day(read_table(spark, root, "cell_puts"), state)
    return state.read()


def cell_get_by_key(
    spark: SparkSession, root: str, keys: Sequence[str] = (*(f"acct-{i:09d}" for i in range(10)), "acct-none"), table: str | None = None
) -> DataFrame:
    """All current cells of the given row keys, read from a stored table that later fetches can use again.

    The table is made of the puts at the first fetch; give its folder to fetch from it again.
    """
    state = CellState(spark, table or scratch_path(spark, "cells-by-key"))
    if not state.places:
        state.merge(read_table(spark, root, "cell_puts"))
    return state.get(keys)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

CELL_GET_BY_KEY_SQL = """
SELECT row_key, family, qualifier, value, version FROM cell_puts
WHERE row_key LIKE 'acct-00000000_' OR row_key = 'acct-none'
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
"""
