"""Jaccard self-join of texts on word n-grams, with parity sketches.

A text is the set of its distinct shingle hashes.  A parity sketch XORs them
into bits: a shingle that only one of two sets holds changes one place, so two
sketches differ in at most as many places as the sets differ in shingles.  Sets
with a Jaccard similarity of t or more and sizes up to h differ in at most
D = (1 - t) / (1 + t) * 2h shingles.  Cut into more than D parts, their
sketches must agree in a whole part: joining on single parts finds every such
pair.  D depends on size, so the join runs in bands of sizes; a set also takes
part in the bands above its own whose smallest sets it may link with.

The steps: equal sets become one; the sets that share a part with the same
smallest set meet there, and their whole sketches rule out most pairs; what may
still be linked forms families, inside which the shingle sets themselves
decide.  Families thus follow from whole sketches: a passage that many texts
share, or a part with few shingles, brings texts together but ties no family.
A pair that could only link texts already known to be
connected is not looked at, since the result states components, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.arrow_text import give_back_memory, groups, mix, shingle_sets
from batchlens.llm.families import Union, into_cells
from batchlens.operators.components import edge_components
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table

#: From this similarity on, in percent, parts hold enough shingles to tell texts apart.  Below it, bands are
#: narrower and more parts may be left out; otherwise unrelated texts would often meet.
CLOSE_PERCENT = 88
#: Shingles held by one block of a family; two blocks meet in one task.
BLOCK_SHINGLES = 2_000_000
#: Shingles behind one block of sketches, which take one or two bits for each.
BLOCK_SKETCHED = 16_000_000
#: Parts with fewer shingles than this say little and are left out where spare parts allow it.
FEW_SHINGLES = 4
#: 64-bit words of the sketch that rules out pairs inside a family.
FILTER_WORDS = 32


def band_edges(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each band; sets below the first edge link only if they are equal."""
    factor = 1.5 if percent >= CLOSE_PERCENT else 1.35
    edge = (100 + percent) // (2 * (100 - percent)) + 1 if percent < 100 else largest
    edges = [edge]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * factor)))
    return np.array(edges)


def most_different(percent: int, total: int) -> int:
    """Most shingles in only one of two sets that are similar enough and have total shingles together."""
    return (100 - percent) * total // (100 + percent)


def parity_words(hashes: np.ndarray, words: int) -> np.ndarray:
    """A sketch of 64 * words bits: each bit tells whether an odd number of hashes falls on it."""
    spot = (hashes >> np.uint64(6)) % np.uint64(words) * np.uint64(64) + (hashes & np.uint64(63))
    odd = np.bincount(spot.astype(np.int64), minlength=words * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def whole_sketch(hashes: np.ndarray) -> np.ndarray:
    """A parity sketch with at least one bit for each shingle; its length is a power of two, so that it can be folded."""
    return parity_words(hashes, 1 << max(0, (len(hashes) - 1) // 64).bit_length())


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has at a smaller length."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def part_keys(hashes: np.ndarray, percent: int, edges: np.ndarray) -> np.ndarray:
    """The join keys of a set, given as sorted hashes: its sketch's parts in the band of each size it may link with.

    Some spare further parts are cut, so that two similar sets agree in more parts than are spare, and up to
    as many parts with the fewest shingles are left out.  Parts that agree hold equally many shingles, so
    both sets leave out the same ones among those, and at least one is kept.
    """
    n = len(hashes)
    band = int(np.searchsorted(edges, n, "right")) - 1
    keys = []
    for b in range(max(band, 0), int(np.searchsorted(edges, 100 * n // percent, "right"))):
        if 100 * n >= percent * edges[b]:
            different = most_different(percent, 2 * (int(edges[b + 1]) - 1))
            spare = different // 8 + 1 if percent >= CLOSE_PERCENT else 2 * different // 5 + 1
            parts = different + 1 + spare
            part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            held = np.diff(ends)
            run = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(hashes))])
            words = run[ends[1:]] ^ run[ends[:-1]]
            keep = held >= min(int(np.partition(held, spare)[spare]), FEW_SHINGLES)
            place = np.arange(parts, dtype=np.uint64) + np.uint64(b << 40)
            keys.append(mix(words + mix(place))[keep])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _sketch(percent: int, length: int):
    edges = band_edges(percent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in batches:
            sizes, one, two, keys, sketches = [], [], [], [], []
            named, seen = batch.column("doc_id").is_valid().to_pylist(), set()
            for has_id, hashes in zip(named, shingle_sets(batch.column("text"), length)):
                sizes.append(len(hashes))
                one.append(np.bitwise_xor.reduce(mix(hashes), initial=np.uint64(0)))
                two.append(np.add.reduce(hashes, initial=np.uint64(0)))
                same = sizes[-1], int(one[-1]), int(two[-1])
                new = has_id and same not in seen  # copies would only repeat the keys
                if new:
                    seen.add(same)
                keys.append(part_keys(hashes, percent, edges).view(np.int64) if new else np.zeros(0, np.int64))
                sketches.append(whole_sketch(hashes).tobytes())
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()),
                    pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *keys])), pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_one", "set_two", "parts", "sketch"],
            )

    return run


def may_link(sizes: np.ndarray, sketches: list[np.ndarray], percent: int, blocks: np.ndarray | None = None) -> np.ndarray:
    """The smallest position that each set may be connected to, as far as sketches tell; no similar pair is ruled out.

    With blocks, only sets of different blocks are compared.
    """
    lengths = np.array([len(s) for s in sketches])
    roots = np.arange(len(sizes))
    for words in np.unique(lengths):
        at = np.flatnonzero(lengths >= words)
        at = at[np.argsort(lengths[at], kind="stable")]  # those of this length first; each meets all after it
        rows = np.stack([folded(sketches[i], words) for i in at])
        size, block = sizes[at], None if blocks is None else blocks[at]
        for k in range(min(int((lengths == words).sum()), len(at) - 1)):
            later = size[k + 1 :]
            may = np.minimum(later, size[k]) * 100 >= percent * np.maximum(later, size[k])
            may &= roots[at[k + 1 :]] != roots[at[k]]
            if block is not None:
                may &= block[k + 1 :] != block[k]
            near = np.flatnonzero(may) + k + 1
            apart = np.bitwise_count(rows[near] ^ rows[k]).sum(1, dtype=np.int64)
            near = near[apart * (100 + percent) <= (100 - percent) * (size[near] + size[k])]
            if len(near):
                joined = np.unique(np.append(roots[at[near]], roots[at[k]]))
                roots[np.isin(roots, joined)] = joined[0]
    return roots


def _possible_links(percent: int):
    """Tie the members of each cell whose sketches allow a link."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, ["family", "low", "high"]):
            ids = rows.column("doc_id").to_numpy()
            sketches = [np.frombuffer(s, np.uint64) for s in rows.column("sketch").to_pylist()]
            across = rows.column("low")[0].as_py() != rows.column("high")[0].as_py()
            roots = ids[may_link(rows.column("n_shingles").to_numpy(), sketches, percent, rows.column("block").to_numpy() if across else None)]
            tied = ids != roots
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(roots[tied])], ["doc_id", "other"])
        give_back_memory()

    return run


def _links(percent: int, length: int):
    """Link the members of each cell; returns each member with the smallest member found connected to it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, ["family", "low", "high"]):
            ids = rows.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            sets = [s for c in rows.column("text").chunks for s in shingle_sets(c, length)]
            sets, ids = [sets[i] for i in order], ids[order]
            blocks = rows.column("block").to_numpy()[order]
            across = rows.column("low")[0].as_py() != rows.column("high")[0].as_py()
            sizes = np.array([len(s) for s in sets])
            sketches = np.stack([parity_words(s, FILTER_WORDS) for s in sets])
            found = Union(len(ids))
            for i in range(len(ids) - 1):
                total = sizes[i + 1 :] + sizes[i]
                may = np.minimum(sizes[i + 1 :], sizes[i]) * 100 >= percent * np.maximum(sizes[i + 1 :], sizes[i])
                may &= sizes[i + 1 :] > 0
                if across:
                    may &= blocks[i + 1 :] != blocks[i]
                later = np.flatnonzero(may)
                apart = np.bitwise_count(sketches[i + 1 + later] ^ sketches[i]).sum(1, dtype=np.int64)
                for j in later[apart * (100 + percent) <= (100 - percent) * total[later]] + i + 1:
                    if found.find(i) != found.find(j):
                        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                            found.join(i, j)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[found.roots()]), rows.column("blocks").combine_chunks().take(pa.array(order))],
                ["doc_id", "root", "blocks"],
            )
        give_back_memory()

    return run


def similar_text_components(docs: DataFrame, percent: int = 90, length: int = 3) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Two texts are linked when 100 * shared shingles >= percent * shingles of either; component_id is
    the smallest doc_id reachable over links, the row's own included.

    Null, empty and blank texts have no shingles and link with nothing.  A text with fewer than
    ``length`` words is one shingle.  Rows with a null doc_id keep their count and get a null
    component_id.  Rows that share a doc_id count as one document with several texts.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = scratch_path(spark, "shingle-sketches")
    texts.mapInArrow(
        _sketch(percent, length), "doc_id long, n_shingles long, set_one long, set_two long, parts array<long>, sketch binary"
    ).write.parquet(path)
    sketched = spark.read.parquet(path)
    same = ["n_shingles", "set_one", "set_two"]

    linkable = sketched.where("doc_id is not null and n_shingles > 0")
    sets = linkable.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    # Keys are most of what moves, so they move once: sorted by part, each row finds the first text beside it.
    parts = linkable.select("doc_id", F.explode("parts").alias("part"))
    centre = F.min("doc_id").over(Window.partitionBy("part"))
    met_path = scratch_path(spark, "shared-parts")
    parts.withColumn("centre", centre).where("doc_id > centre").select("doc_id", "centre").distinct().write.parquet(met_path)
    # Copies of a set have nothing to add: the first text of each set stands for all of them from here on.
    first = linkable.select("doc_id", *same).join(sets, same).select("doc_id", "first_id").distinct()
    tied = spark.read.parquet(met_path).join(first, "doc_id").select("centre", F.col("first_id").alias("node"))
    tied = tied.join(first.withColumnRenamed("doc_id", "centre"), "centre").select("node", F.col("first_id").alias("centre"))
    tie_path = scratch_path(spark, "shared-parts-of-sets")
    tied.where("node != centre").distinct().write.parquet(tie_path)
    ties = spark.read.parquet(tie_path)
    met = ties.union(ties.select("centre", "centre").distinct()).toDF("node", "family")
    weights = linkable.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("weight")).groupBy("node").agg(F.max("weight").alias("weight"))
    meetings = into_cells(met.join(weights, "node").withColumnRenamed("node", "id"), BLOCK_SKETCHED)
    possible = (
        linkable.select("doc_id", "n_shingles", "sketch").join(meetings.withColumnRenamed("id", "doc_id"), "doc_id")
        .select("doc_id", "n_shingles", "sketch", "family", "block", "low", "high")
        .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
        .mapInArrow(_possible_links(percent), "doc_id long, other long")
    )
    families = edge_components(possible, "doc_id", "other")

    cells = into_cells(families.join(weights, "node").select(F.col("node").alias("id"), F.col("component").alias("family"), "weight"), BLOCK_SHINGLES)
    cell_path = scratch_path(spark, "family-cells")
    cells.write.parquet(cell_path)  # stored, so that Spark knows how few texts have a family and moves only those
    cells = spark.read.parquet(cell_path)
    compared = (
        texts.join(cells.withColumnRenamed("id", "doc_id"), "doc_id")
        .select("doc_id", "text", "family", "blocks", "block", "low", "high")
        .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
        .mapInArrow(_links(percent, length), "doc_id long, root long, blocks long")
    )
    link_path = scratch_path(spark, "shingle-links")
    compared.write.parquet(link_path)
    links = spark.read.parquet(link_path)
    whole = links.where("blocks <= 1 and doc_id > root").select(F.col("doc_id").alias("node"), F.col("root").alias("component"))
    spread = edge_components(links.where("blocks > 1"), "doc_id", "root")
    roots = whole.union(spread.where("node > component")).groupBy("node").agg(F.min("component").alias("component"))

    labels = sets.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    return sketched.drop("parts", "sketch").join(labels, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_text_components(read_table(spark, root, "documents"))
