"""Dense 1-based positions in a global order, without funnelling rows into one task.

An unpartitioned ``row_number()`` window sorts every row in a single task.
Instead, rows are numbered by where they sit in storage.  Files written from a
range-sorted DataFrame hold consecutive ranges in part-number order, and each
split of a file is read by one task in row order, with a counter that grows by
one per row.  Counting rows per split gives a table with one row per split;
its running totals are the offsets of the splits, and a row's position is its
split's offset plus its index in the split.  The sorted rows are written once
to the shared checkpoint folder, which also cuts the lineage, so a lost
executor re-reads files instead of re-sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import scratch_path

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike] | ColumnLike) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def storage_order(file_path: Column, block_start: Column) -> Column:
    """Sort key of a split: folder, then part number (numerically), file name and offset.

    Files not named ``part-N...`` have a NULL part number and order by name.
    """
    folder = F.regexp_extract(file_path, r"^(.*/)?[^/]*$", 1)
    part = F.regexp_extract(file_path, r"(?:^|/)part-([0-9]+)[^/]*$", 1)
    number = F.when(part != "", part.cast("long"))
    return F.struct(folder.alias("folder"), number.alias("part"), file_path.alias("file"), block_start.alias("block"))


def number_by_storage(df: DataFrame, split: str, row: str, name: str = "pos") -> DataFrame:
    """Number rows 1.. in (``split``, ``row``) order, where ``split`` orders the storage
    splits and ``row`` grows by one per row inside a split."""
    sizes = df.groupBy(split).agg(F.count(F.lit(1)).alias("_size"), F.min(row).alias("_first"))
    before = Window.orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(split, "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = df.join(offsets, split).withColumn(name, F.col("_offset") + (F.col(row) - F.col("_first")) + F.lit(1))
    return numbered.drop("_first", "_offset")


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnLike] | ColumnLike,
    name: str = "pos",
    within: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique column) for the
    positions to be deterministic.  With ``within``, positions restart at 1 for
    every value of that column, which is put first in the sort; this suits a
    column with few values (their start offsets form a tiny table).
    """
    spark = df.sparkSession
    keys = _cols(order_by)
    if within is not None:
        keys = [F.col(within), *keys]
    path = scratch_path(spark, "ordered")
    df.orderBy(*keys).write.parquet(path)
    stored = spark.read.parquet(path)
    tagged = stored.select(
        *[F.col(c) for c in stored.columns],
        storage_order(F.col("_metadata.file_path"), F.col("_metadata.file_block_start")).alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = number_by_storage(tagged, "_split", "_row", name).drop("_split", "_row")
    if within is not None:
        starts = numbered.groupBy(within).agg(F.min(name).alias("_start"))
        numbered = numbered.join(starts, within).withColumn(name, F.col(name) - F.col("_start") + F.lit(1))
        numbered = numbered.drop("_start")
    return numbered


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[ColumnLike] | ColumnLike,
    right_order: Sequence[ColumnLike] | ColumnLike,
    right_skip: int = 0,
    name: str = "pos",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the (i + right_skip)-th row of ``right``.

    Both sides are numbered with :func:`with_position`; unpaired rows are dropped.
    Column names of the two sides must not clash apart from ``name``.
    """
    lhs = with_position(left, left_order, name)
    rhs = with_position(right, right_order, "_rpos").withColumn(name, F.col("_rpos") - F.lit(right_skip))
    return lhs.join(rhs.drop("_rpos"), name)
