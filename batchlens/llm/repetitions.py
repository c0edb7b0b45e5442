"""Periodic runs: passages that say the same words over and over, such as stuck output and padded spam.

A run is a stretch of words with smallest period q that no neighbouring word
extends.  Every run holds a Lyndon word of length q that is the longest one to
start at its place, for the order of the words or for the reverse order.  So
there are at most two candidates for each word, and each is extended in both
directions by asking how far two suffixes agree.  A suffix tree of the words
answers that to the right, one of the reversed words to the left: the tree is
built by Ukkonen's method, its Euler tour keeps the smallest depth between
neighbouring leaves, and the smallest of these between two leaves is the depth
of their lowest common ancestor.

Trees are built only where runs can lie.  Each three words in a row of a run
stand in it at least three times, so stretches without such triples are left
out beforehand; this loses no run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.arrow_text import encode_runs, mix, text_slices, words
from batchlens.sources.tables import read_table

#: A run has at least this many words and holds its period this many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Short stretches share a tree until it holds this many words.
SHARED_WORDS = 20_000


class CommonPrefixes:
    """How many words two suffixes of a sequence share, in constant time for each pair."""

    def __init__(self, codes: np.ndarray):
        """Build the suffix tree of codes, which must be numbers from 1 on."""
        tour, low = self._tour(*self._tree([*codes.tolist(), 0]))
        self.rank = np.empty(len(tour), np.int64)
        self.rank[tour] = np.arange(len(tour))
        self.lowest = [low]
        while len(self.lowest[-1]) > 1 << (len(self.lowest) - 1):
            last, step = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _tree(s: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
        """Ukkonen's construction: ``edges, starts, stops, symbols``.

        edges leads from ``node * symbols + first symbol`` to the child, whose edge reads s[starts:stops].
        """
        size, symbols = len(s), max(s) + 1
        edges: dict[int, int] = {}
        starts, stops, links = [0], [0], [0]
        node = edge = length = pending = 0
        for i, symbol in enumerate(s):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                key = node * symbols + s[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    stops.append(size)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    begin = starts[child]
                    reach = stops[child] - begin
                    if length >= reach:
                        node, edge, length = child, edge + reach, length - reach
                        continue
                    if s[begin + length] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    fork = len(starts)
                    starts += (begin, i)
                    stops += (begin + length, size)
                    links += (0, 0)
                    starts[child] = begin + length
                    edges[key] = fork
                    edges[fork * symbols + symbol] = fork + 1
                    edges[fork * symbols + s[begin + length]] = child
                    if unlinked:
                        links[unlinked] = fork
                    unlinked = fork
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        return edges, starts, stops, symbols

    @staticmethod
    def _tour(edges: dict[int, int], starts: list[int], stops: list[int], symbols: int) -> tuple[np.ndarray, np.ndarray]:
        """Leaves in order, as the suffixes' first places, and the depth at which each parts from the leaf before it.

        The Euler tour enters (2 * node) and leaves (2 * node + 1) every node; each step knows the next one, and
        doubling these links gives every step's place on the tour.
        """
        nodes = len(starts)
        keys, child = np.fromiter(edges, np.int64, len(edges)), np.fromiter(edges.values(), np.int32, len(edges))
        order = np.argsort(keys)
        parent, child = (keys[order] // symbols).astype(np.int32), child[order]
        is_first = np.append(True, parent[1:] != parent[:-1])
        following = np.arange(2 * nodes, dtype=np.int32)
        following[::2] += 1
        following[2 * parent[is_first]] = 2 * child[is_first]
        following[2 * child + 1] = 2 * parent + 1
        later = np.flatnonzero(~is_first)
        following[2 * child[later - 1] + 1] = 2 * child[later]
        leaves = np.flatnonzero(following[::2] == np.arange(1, 2 * nodes, 2))
        left = np.ones(2 * nodes, np.int32)
        left[1] = 0
        for _ in range(int(2 * nodes).bit_length()):
            left += left[following]
            following = following[following]
        place = 2 * nodes - 1 - left
        step = np.empty(2 * nodes, np.int64)
        length = np.array(stops) - np.array(starts)
        step[place[::2]], step[place[1::2]] = length, -length
        depth = np.cumsum(step)
        visited = np.sort(place[2 * leaves])
        return len(leaves) - depth[visited], np.append(0, np.minimum.reduceat(depth, visited)[:-1])

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words shared by the suffixes at i and at j; i and j differ and may be the end of the sequence."""
        a, b = self.rank[i], self.rank[j]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(float))[1] - 1
        shared = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            shared[own] = np.minimum(self.lowest[k][a[own]], self.lowest[k][b[own] - (1 << k)])
        return shared


def next_smaller(values: list[int]) -> list[int]:
    """For each value the place of the next smaller one, or the length of the list."""
    found = [len(values)] * len(values)
    open_places: list[int] = []
    for i, v in enumerate(values):
        while open_places and values[open_places[-1]] > v:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def periodic_runs(codes: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """All runs of a sequence as rows ``start, length, period``, by start, then period."""
    size = len(codes)
    codes = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
    ahead, behind = CommonPrefixes(codes), CommonPrefixes(codes[::-1])
    places = np.arange(size)
    ends = [np.array(next_smaller((sign * ahead.rank).tolist()))[:size] for sign in (1, -1)]
    start, stop = np.concatenate([places, places]), np.concatenate(ends)
    start, stop = start[stop < size], stop[stop < size]
    period = stop - start
    right = ahead(start, stop)
    left = behind(size - start, size - stop)
    found = np.stack([start - left, period + left + right, period], 1)
    found = found[found[:, 1] >= np.maximum(least_words, least_times * period)]
    return np.unique(found, axis=0)


def runs_of_stretches(codes: np.ndarray, stretches: Iterable[tuple[int, int]]) -> Iterator[np.ndarray]:
    """Runs of several stretches of codes, as arrays of ``start, length, period``, in order.

    Short stretches share a pair of trees; a number that stands nowhere else keeps them apart.
    """
    held: list[tuple[int, int]] = []

    def runs() -> np.ndarray:
        sizes = np.array([b - a + 1 for a, b in held])
        shift = np.array([a for a, _ in held]) - (np.cumsum(sizes) - sizes)
        joined = np.concatenate([np.append(codes[a:b], -1 - i) for i, (a, b) in enumerate(held)])
        found = periodic_runs(joined)
        found[:, 0] += np.repeat(shift, sizes)[found[:, 0]]
        return found

    for stretch in stretches:
        held.append(stretch)
        if sum(b - a for a, b in held) >= SHARED_WORDS:
            yield runs()
            held.clear()
    if held:
        yield runs()


def repetitive_stretches(codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches ``start, stop`` that hold all runs of at least six words and four periods; row i begins at first[i].

    A stretch consists of word triples that stand in it three times or more.
    """
    at = np.arange(max(0, len(codes) - 2))
    part = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = at[part[at] == part[at + 2]]
    part = part[at]
    scale = np.uint64(0x9E3779B97F4A7C15)
    words3 = [codes[k:].astype(np.uint64) for k in range(3)]
    triple = np.zeros(len(at), np.uint64)
    for w in words3:
        triple = mix(triple * scale + w[at])
    while len(at):
        _, which, times = np.unique(mix(triple + part.astype(np.uint64) * scale), return_inverse=True, return_counts=True)
        kept = np.flatnonzero(times[which] >= 3)
        kept_at, kept_part = at[kept], part[kept]
        begins = np.append(True, (np.diff(kept_at) > 1) | (np.diff(kept_part) != 0))[: len(kept)]
        stretch = np.cumsum(begins) - 1
        long = np.bincount(stretch, minlength=1)[stretch] >= 4 if len(kept) else np.zeros(0, bool)
        if long.all() and len(kept) == len(at):
            bounds = np.flatnonzero(begins)
            yield from zip(at[bounds].tolist(), (at[np.append(bounds[1:], len(at)) - 1] + 3).tolist())
            return
        at, part, triple = kept_at[long], stretch[long], triple[kept[long]]


def find_repetitions(docs: DataFrame) -> DataFrame:
    """Find all runs of at least six words that hold their period four times or more.

    Returns ``doc_id, n_words, runs, collapsed`` for every row: runs as ``start`` (word number from 0),
    ``length, period``, by start, then period; collapsed is the text with single spaces in which each
    run is said only once.  Words lie between ASCII white space and compare exactly.  Null, empty and blank
    texts have no words, no runs and an empty collapsed text.  Texts are read whole, however long; a run as
    long as its text takes about a kilobyte of memory for each word.  Null and repeated ids are rows like any
    other, further columns are ignored, and an empty table gives no rows.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                starts, stops, first = words(data, offsets)
                codes, _ = encode_runs(data, starts, stops)
                runs = np.concatenate([np.zeros((0, 3), np.int64), *runs_of_stretches(codes, repetitive_stretches(codes, first))])
                doc_of = np.searchsorted(first, runs[:, 0], "right") - 1
                runs[:, 0] -= first[doc_of]
                bounds = np.searchsorted(doc_of, np.arange(len(offsets))).tolist()
                all_runs, collapsed = [], []
                for doc in range(len(offsets) - 1):
                    said = data[offsets[doc] : offsets[doc + 1]].tobytes().split()
                    own = runs[bounds[doc] : bounds[doc + 1]].tolist()
                    if own:
                        again = np.zeros(len(said), bool)
                        for start, length, period in own:
                            again[start + period : start + length] = True
                        said = [said[i] for i in np.flatnonzero(~again).tolist()]
                    all_runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                    collapsed.append(b" ".join(said))
                columns = [batch.column("doc_id").slice(row, len(all_runs)), pa.array(np.diff(first)), pa.array(all_runs, run_type)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run that holds its period most often; of equals the first, then that with the smallest period."""
    order = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run")))
    return F.array_max(order)["run"]


def repetition_digests(found: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is how often the strongest run holds its period, in thousandths rounded down.  Without
    runs, the four columns of the strongest run are null.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("top", strongest_run(F.col("runs")))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_repetitions(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the periodic runs of every document."""
    return repetition_digests(find_repetitions(read_table(spark, root, "documents")))
