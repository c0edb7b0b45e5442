"""Array helpers for text columns inside Arrow batches: slices, words, hashes, groups of rows.

Words are runs of bytes other than space and the control characters 9 to 13;
upper-case A to Z count as lower case.  Text stays in Arrow's buffers: word
positions are found for a whole slice at once, and Arrow's own dictionary
encoding finds the distinct words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once, in bytes.  It bounds memory; a longer text forms a slice of its own.
SLICE_BYTES = 2 << 20


def worker_cache() -> dict:
    """Objects that live as long as the Python worker, for models that are costly to load."""
    import sys
    import types

    return sys.modules.setdefault("_batchlens_worker", types.ModuleType("_batchlens_worker")).__dict__.setdefault("cache", {})


def give_back_memory(forget: bool = True) -> None:
    """Return freed memory to the system, and first drop the worker's cached models unless told not to.

    Workers live on between stages, so what one stage has freed or cached would add to what the next one needs.
    """
    import ctypes

    if forget:
        worker_cache().clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def plain_text(column: pa.Array) -> pa.Array:
    """The column as large strings without nulls (null becomes empty), starting at its buffer's first byte."""
    import pyarrow.compute as pc

    column = pc.fill_null(column.cast(pa.large_string()), "")
    return pa.concat_arrays([column]) if column.offset else column


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, offsets`` of consecutive slices of about ``size`` bytes each."""
    column = plain_text(column)
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if ends[-1] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop
    pa.default_memory_pool().release_unused()


def encode_runs(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """``codes, distinct values`` of the byte runs that lie between starts and stops, in order.

    Gaps between runs become values of their own inside Arrow's array and are dropped again.
    """
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.binary())
    tight = len(starts) == 1 or bool((stops[:-1] == starts[1:]).all())
    bounds = np.append(starts, stops[-1]) if tight else np.stack([starts, stops], 1).ravel()
    runs = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    encoded = runs.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (codes if tight else codes[::2]).astype(np.int64), encoded.dictionary


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, stops, first`` of all words; first[i] is the number of words before row i."""
    word = (data != 32) & ((data < 9) | (data > 13))
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = (word[0], word[-1]) if len(data) else (False, False)
    edge[1:-1] = word[1:] != word[:-1]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    inner = np.unique(inner[word[inner] & word[inner - 1]])  # a word that touches the next row's first word
    at = np.sort(np.concatenate([np.flatnonzero(edge), inner, inner]))
    starts, stops = at[::2], at[1::2]
    return starts, stops, np.searchsorted(starts, offsets)


def lowered(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case, all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct 64-bit hashes of its word n-grams.

    A text with fewer words has its whole word sequence as the only one; a text without words has none.
    """
    import xxhash

    for _, data, offsets in text_slices(column):
        data = lowered(data)
        starts, stops, first = words(data, offsets)
        codes, distinct = encode_runs(data, starts, stops)
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_numpy(zero_copy_only=False)], np.uint64)
        hashes = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
        rolled = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
        for k in range(length):
            rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(rolled)])
        for i in range(len(offsets) - 1):
            a, b = first[i], first[i + 1]
            if b - a >= length:
                own = np.sort(rolled[a : b - length + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + h)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def groups(batches: Iterable[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[pa.Table]:
    """Rows that agree in keys, as one table each; the batches must be sorted by keys.

    A group that reaches ``most`` rows comes in several tables, of which all but the last have that many or more.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and (key != last or most and sum(h.num_rows for h in held) >= most):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
