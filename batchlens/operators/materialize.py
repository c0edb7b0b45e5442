"""Cutting lineage with a reliable checkpoint that computes its input only once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from batchlens.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored copy.

    A reliable checkpoint runs one job to evaluate its input and another to
    write it, which would evaluate the input twice.  The input is therefore
    cached for the duration of the checkpoint, so the writing job reads the
    cached blocks; the cache is released once the files are written.  The
    result keeps the input's partitions and reads them from shared storage,
    so a lost executor never forces a recomputation of the lineage.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
