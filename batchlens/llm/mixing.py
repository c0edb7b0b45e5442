"""Mixing sources to target weights by apportioning equal blocks of words.

Every source's words are cut into blocks of equal size, and the mix is a number
of blocks for each source.  Sainte-Laguë's rule hands out the blocks: the next
one always goes to the source with the highest quotient of its target and
twice its blocks so far plus one.  A second apportionment spreads a source's
blocks over its shards, each a bounded number of documents.  Within a shard,
documents stand in a seeded order, and the quota is a run of blocks from a
seeded start, around the end if need be; so all but two documents of a shard
are taken whole, once more or once less often than the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.sources.tables import read_table

BLOCK_WORDS = 16
#: Documents in a shard, about.
SHARD_DOCUMENTS = 20_000
#: No document is taken more often than this.
MOST_REPEATS = 3
#: Weights of the sources in their order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def shared_out(sizes: Sequence[float], weights: Sequence[float], total: float, repeats: float = MOST_REPEATS) -> np.ndarray:
    """Split total by weight; no share exceeds repeats times its size, and the excess goes to the others by weight."""
    most, weights = repeats * np.asarray(sizes, float), np.asarray(weights, float)
    shares, full = np.zeros(len(most)), np.zeros(len(most), bool)
    while not full.all():
        rest = max(0.0, total - most[full].sum())
        shares = np.where(full, most, rest * weights / weights[~full].sum())
        over = ~full & (shares > most)
        if not over.any():
            break
        full |= over
        shares = np.where(full, most, shares)
    return shares


def apportion(votes: Sequence[float], most: Sequence[int], seats: int) -> np.ndarray:
    """Sainte-Laguë: give each seat to the highest votes / (2 * seats so far + 1), never beyond ``most``.

    All seats that one common divisor gives are handed out at once, the last few one by one.  Ties go to the first.
    """
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    seats = min(int(seats), int(most[votes > 0].sum()))

    def given(divisor: float) -> np.ndarray:
        return np.minimum(most, np.floor(np.minimum(votes / divisor + 0.5, 2.0**60)).astype(np.int64))

    held = np.zeros(len(votes), np.int64)
    if seats > 0:
        low, high = votes.max() / (4.0 * seats + 4), 4 * votes.max()
        while given(low).sum() < seats:
            low /= 4
        for _ in range(100):
            middle = (low * high) ** 0.5
            low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
        held = given(high) if given(high).sum() <= seats else given(high * (1 + 1e-12))
    queue = [(-votes[i] / (2 * held[i] + 1), i) for i in range(len(votes)) if votes[i] > 0 and held[i] < most[i]]
    heapq.heapify(queue)
    for _ in range(seats - int(held.sum())):
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """Mix all rows of ``doc_id, text, source``: how many words of each document the mix takes.

    Returns ``doc_id, size`` (words), ``source_size, target`` (words of its source, and wanted from it),
    ``taken`` (words, repeats counted) and the ``keep`` columns.  Sources are ordered by code point, null
    last, and take the weights in turn; all targets together equal all sizes.  Null and blank texts have
    size 0 and nothing is taken.  Null and repeated doc_ids are rows like any other.  The same rows and
    seed give the same mix.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("turn"), *keep)
    counts = docs.groupBy("source").count().toArrow()  # one row for each source
    counted = dict(zip(counts["source"].to_pylist(), counts["count"].to_pylist()))
    place = {s: i for i, s in enumerate(counted)}

    def by_source(columns: dict[str, pa.DataType], rows: list[tuple]) -> DataFrame:
        """A small table of rows that begin with a source.  As an Arrow table it reaches Spark without Python workers."""
        of = counts["source"].take(pa.array([place[r[0]] for r in rows], pa.int64()))
        rest = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(columns.values(), 1)]
        return F.broadcast(spark.createDataFrame(pa.table([of, *rest], ["of", *columns])))

    names = sorted((s for s in counted if s is not None), key=str) + [None] * (None in counted)
    shards = by_source({"shards": pa.int64()}, [(s, -(-counted[s] // SHARD_DOCUMENTS)) for s in names])
    dealt = rows.join(shards, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", F.pmod("turn", "shards"))
    parts: dict = {s: [] for s in names}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("words")).orderBy("shard").toArrow().to_pylist():  # one row for each shard
        parts[r["source"]].append((r["shard"], r["words"]))

    sizes = [sum(w for _, w in parts[s]) for s in names]
    targets = shared_out(sizes, [weights[i % len(weights)] for i in range(len(names))], float(sum(sizes)))
    blocks = {s: [max(1, round(w / BLOCK_WORDS)) if w else 0 for _, w in parts[s]] for s in names}
    wanted = [t * sum(blocks[s]) / n if n else 0.0 for s, n, t in zip(names, sizes, targets)]
    quotas = apportion(wanted, [MOST_REPEATS * sum(blocks[s]) for s in names], round(sum(wanted))) if names else []
    plan = []
    for s, n, target, quota in zip(names, sizes, targets, quotas):
        each = apportion([w for _, w in parts[s]], [MOST_REPEATS * b for b in blocks[s]], int(quota))
        for (shard, words), b, q in zip(parts[s], blocks[s], each.tolist()):
            start = (seed * 7919 + shard * 104729) % b if b else 0
            edge = lambda k: k * words // b if b else 0
            end = start + q % b if b else 0
            plan.append((s, shard, n, float(target), q // b if b else 0, edge(start), edge(min(end, b)), edge(max(0, end - b))))
    whole = dict.fromkeys(["part", "source_size", "target", "rounds", "low", "high", "wrapped"], pa.int64())
    table = by_source(whole | {"target": pa.float64()}, plan)

    before = Window.partitionBy("source", "shard").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.drop("of", "shards").withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.join(table, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
    stop = F.col("at") + F.col("size")
    run = F.greatest(F.lit(0), F.least(stop, "high") - F.greatest("at", "low")) + F.greatest(F.lit(0), F.least(stop, "wrapped") - F.col("at"))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("rounds") + run).alias("taken"), *keep)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mix_sources(read_table(spark, root, "documents"))
