"""Packing tokenized documents into training sequences by the histogram of their lengths.

Documents are cut into pieces of the sequence length; the rest of each document
is a shorter piece.  The packing itself sees only how many pieces have each
length: lengths are placed from the longest to the shortest, each time into the
pack that holds least so far, for all pieces of that length and all packs of
that pattern at once.  The resulting patterns (at most a few thousand, however
many pieces there are) are joined back to the pieces by their rank within their
length.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.arrow_text import give_back_memory
from batchlens.llm.pretokens import worker_codec
from batchlens.llm.token_counts import read_definition
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table

#: Pieces of one length that are ranked together by one task.
RANKED_TOGETHER = 100_000
#: Most texts that Spark hands to a Python worker at once, and about how many bytes; the text that exceeds them ends the batch.  Both hold such a
#: batch in memory outside Spark's own, twice while it grows, and the worker needs many times its size to find the tokens.
BATCH_TEXTS = 2_000
BATCH_BYTES = 512 << 10
ARROW_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def token_pieces(docs: DataFrame, definition: str, longest: int, end_id: int, with_ids: bool) -> DataFrame:
    """Tokenize each document, add end_id and cut it: ``doc_id, start, length, ids_crc32, doc_tokens[, ids]``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared.value)
        for batch in batches:
            row = 0
            for codes, first, ids in codec.slices(batch.column("text")):
                docs = len(first) - 1
                flat, sizes = np.frombuffer(b"".join([*ids, struct.pack("<I", end_id)]), "<i4"), np.array([*map(len, ids), 4], np.int64) // 4
                # Each document's pre-tokens, followed by the end id as one more.
                codes = np.insert(codes, first[1:], len(ids))
                ends = np.append(0, np.cumsum(sizes[codes]))
                stream = flat[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes])]
                begin = ends[first + np.arange(docs + 1)]
                total = np.diff(begin)
                pieces = -(-total // longest)
                doc = np.repeat(np.arange(docs), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
                length = np.minimum(longest, total[doc] - start)
                cuts = np.append(0, np.cumsum(length))
                data = memoryview(stream).cast("B")
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in itertools.pairwise(cuts.tolist())]
                columns = [batch.column("doc_id").take(pa.array(row + doc)), *(pa.array(x, pa.int64()) for x in (start, length, crc, total[doc]))]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(stream)))
                yield pa.RecordBatch.from_arrays(columns, names)
                row += docs
        give_back_memory(forget=False)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """``packs, lengths in one pack`` so that all pieces of the histogram are placed and no pack exceeds size."""
    open_packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in open_packs.items() if packs and r >= length), default=0)
            if room:
                pattern, packs = open_packs[room].popitem()
            else:
                room, pattern, packs = size, (), -(-left // (size // length))
            used = min(packs, left)
            if pattern and packs > used:
                open_packs[room][pattern] = packs - used
            grown = open_packs[room - length]
            grown[(*pattern, length)] = grown.get((*pattern, length), 0) + used
            left -= used
    return sorted((packs, pattern) for patterns in open_packs.values() for pattern, packs in patterns.items())


def _small_table(spark: SparkSession, names: list[str], rows: list[tuple[int, ...]]) -> DataFrame:
    """Rows of whole numbers.  As an Arrow table they reach Spark without Python workers, which would stay in memory."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names))


def pack_pieces(stored: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id, offset`` to stored pieces with ``doc_id, start, length``.

    A piece of the full size is a sequence of its own.  It stays where it lies and is numbered there, from -1
    downwards; only shorter pieces are ranked and shuffled.
    """
    spark = stored.sparkSession
    full = stored.where(F.col("length") == size).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = stored.where(F.col("length") < size)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for packs, pattern in packing_patterns(histogram, size):
        offset = 0
        for length in pattern:
            slots.append((length, placed[length], placed[length] + packs, sequence - placed[length], offset))
            placed[length] += packs
            offset += length
        sequence += packs

    # Pieces of one length are ranked in parts of bounded size; each part starts where the ones before it end.
    parts = _small_table(spark, ["length", "parts"], [(n, -(-c // RANKED_TOGETHER)) for n, c in histogram.items()])
    dealt = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), "parts")).drop("parts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("nth", F.row_number().over(within)).join(starts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("nth") - 1)
    table = F.broadcast(_small_table(spark, ["slot_length", "low", "high", "shift", "offset"], slots))
    here = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    packed = ranked.join(table, here).withColumn("sequence_id", F.col("rank") + F.col("shift"))
    return full.unionByName(packed.select(*stored.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, definition: str, size: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Pack every row of ``doc_id, text`` into sequences of at most ``size`` tokens.

    One row for each piece: ``doc_id, start`` (its document's tokens before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens`` (with the end
    id), ``ids`` if wanted, ``sequence_id`` and ``offset`` (its place in the sequence).  Null and empty
    texts consist of the end id alone.  Null and repeated doc_ids are packed like any other row; other
    columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-pieces")
    before, bytes_before = spark.conf.get(ARROW_BATCH), spark.conf.get(ARROW_BYTES)
    spark.conf.set(ARROW_BATCH, min(BATCH_TEXTS, int(before)) if int(before) > 0 else BATCH_TEXTS)  # both hold for this write alone
    spark.conf.set(ARROW_BYTES, BATCH_BYTES)
    try:
        token_pieces(docs, definition, size, end_id, with_ids).write.parquet(path)
    finally:
        spark.conf.set(ARROW_BATCH, before)
        spark.conf.set(ARROW_BYTES, bytes_before)
    return pack_pieces(spark.read.parquet(path), size)


def without_ids(packed: DataFrame) -> DataFrame:
    """Packed pieces without their ids, whose number and checksum are taken from the ids that were packed."""
    kept = packed.drop("ids").schema
    names = kept.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
            found = {"length": np.diff(ends).astype(np.int64), "ids_crc32": np.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], np.int64)}
            yield pa.RecordBatch.from_arrays([pa.array(found[c]) if c in found else batch.column(c) for c in names], names)

    return packed.mapInArrow(run, kept)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 1,024 tokens."""
    return without_ids(pack_documents(read_table(spark, root, "documents"), read_definition()))
