"""Filters, keyed reductions and per-key limits.

First-row and first-n selections are written as ``row_number`` windows with a
limit filter.  Spark plans them as a *WindowGroupLimit*: each task keeps at
most ``n`` rows per key before the shuffle, so a key holding a third of the
data still moves only ``n`` rows per task.  ``dropDuplicates`` is never used for
"first" because its survivor is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike] | ColumnLike) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def filter_equals(df: DataFrame, column: ColumnLike, value: str) -> DataFrame:
    """Rows whose column equals ``value`` exactly (text compares byte for byte)."""
    return df.where(_cols(column)[0] == F.lit(value))


def filter_suffix(df: DataFrame, column: ColumnLike, suffix: str) -> DataFrame:
    """Rows whose column, as text, ends with ``suffix``."""
    return df.where(_cols(column)[0].cast("string").endswith(F.lit(suffix)))


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnLike] | ColumnLike,
    order_by: Sequence[ColumnLike] | ColumnLike,
    n: int,
    position: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of every key in ``order_by`` order; ``position`` names the 1-based rank."""
    if n < 1:
        raise ValueError("n must be at least 1")
    rank_col = position or "_rank"
    window = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order_by))
    ranked = df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)
    return ranked if position else ranked.drop(rank_col)


def first_per_key(
    df: DataFrame,
    keys: Sequence[ColumnLike] | ColumnLike,
    order_by: Sequence[ColumnLike] | ColumnLike,
) -> DataFrame:
    """One whole row per key: the first in ``order_by`` order."""
    return first_n_per_key(df, keys, order_by, 1)


def sum_by_key(df: DataFrame, keys: Sequence[ColumnLike] | ColumnLike, measures: Sequence[str]) -> DataFrame:
    """64-bit sums of ``measures`` per key, aggregated partially before the shuffle."""
    return df.groupBy(*_cols(keys)).agg(*[F.sum(F.col(m).cast("long")).alias(m) for m in measures])


def count_by_key(df: DataFrame, keys: Sequence[ColumnLike] | ColumnLike, name: str = "n") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def top_k(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    rank: str = "rank",
    rank_type: str = "int",
) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their 1-based ``rank``.

    The limit is planned as a per-task partial top-k followed by one merge, so
    at most ``k`` rows per task move; the ranking window then sees ``k`` rows.
    ``order_by`` must be a total order for ranks to be deterministic.
    """
    limited = df.orderBy(*order_by).limit(k)
    window = Window.orderBy(*order_by)
    return limited.withColumn(rank, F.row_number().over(window).cast(rank_type))
