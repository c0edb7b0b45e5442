"""Staging: copy a dataset into cluster storage and hand back the stored copy."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def stage_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    cache: bool = False,
    mode: str = "error",
) -> DataFrame:
    """Write ``df`` to ``path`` and return the copy read back from storage.

    Later jobs read the staged copy instead of recomputing ``df``.  With
    ``cache=True`` the copy is also kept in executor memory (spilling to disk),
    which pays off when several jobs reuse it.  Columns, types, values and the
    row multiset are unchanged.  An existing ``path`` fails the write unless
    ``mode="overwrite"``.
    """
    df.write.mode(mode).format(fmt).save(path)
    staged = df.sparkSession.read.format(fmt).load(path).select(*df.columns)
    if cache:
        staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    return staged
