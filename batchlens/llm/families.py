"""Exact comparison inside groups of candidates, however large a group is.

Candidate search puts rows that may be linked into one family.  Each family is
cut into blocks of bounded weight by a hash of the row's id, and every pair of
blocks becomes one cell, handled by one task: a family that fits into one
block is one cell, a larger one is spread over many tasks, and every pair of
rows meets in at least one cell.  Tasks return one row for each member, never
pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def into_cells(members: DataFrame, block_weight: int) -> DataFrame:
    """Add ``blocks, block, low, high`` to ``id, family, weight``: one row for each cell that the member's block is in."""
    blocks = members.groupBy("family").agg(F.ceil(F.sum("weight") / F.lit(block_weight)).alias("blocks"))
    own = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))))
    cells = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("blocks", F.lit(1)) - 1)))
    return cells.select(
        "id", "family", "weight", "blocks", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


class Union:
    """Disjoint sets over positions 0 to n - 1; the root is the smallest position."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up
