"""Frequent items in bounded memory with mergeable Misra-Gries summaries.

Each task keeps at most ``2k`` counters, ``k = ceil(1 / eps)``.  Whenever it
holds more, it subtracts the (k+1)-th largest count from every counter and
drops those that reach zero; each such step removes at least ``k + 1`` times
the subtracted amount from the total, so an item's count is under-estimated by
at most ``N_task / (k + 1)``.  Summaries of all tasks are added per item (at
most ``k`` rows per task cross the shuffle), which bounds the error of the
merged estimate by ``N / (k + 1) < eps * N``, and estimates never exceed the
truth.  Reporting items whose estimate reaches ``(phi - eps) * N`` therefore
returns every item with count at least ``phi * N`` and none below
``(phi - eps) * N``.
"""

from __future__ import annotations

import sys

import math
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.materialize import checkpointed

# Functions of this module run inside Python workers; ship them by value so the
# workers need only pandas and the regex module, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _shrink(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def frequent_items(df: DataFrame, column: str, phi: float, eps: float) -> DataFrame:
    """Items of ``column`` whose share of non-null rows is at least ``phi``, with ``n_est``.

    Returns ``item, n_est``; see the module notes for the guarantees.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = math.ceil(1 / eps)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for batch in batches:
            seen = batch["item"].dropna().value_counts()
            total += int(seen.sum())
            for item, c in seen.items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > 2 * k:
                counts = _shrink(counts, k)
        counts = _shrink(counts, k)
        yield pd.DataFrame(
            {"item": [None, *counts.keys()], "n": [total, *counts.values()]}
        ).astype({"item": object, "n": "int64"})

    summaries = checkpointed(
        df.select(F.col(column).cast("string").alias("item")).mapInPandas(summarise, "item string, n long")
    )
    total = summaries.where(F.col("item").isNull()).agg(F.sum("n")).first()[0] or 0
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("n").alias("n_est"))
    return merged.where(F.col("n_est") >= F.lit((phi - eps) * total))
