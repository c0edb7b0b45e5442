"""Segmenting unspaced Chinese and mixed text into words.

Rules: lower-case the text (Unicode); scan left to right; at a Han character
take the longest dictionary word starting there, else that single character;
take each maximal run of Latin-script letters (full-width ones included) and
ASCII digits as one word; every other character (space, punctuation,
full-width digit) is dropped and ends a run.  Finally drop stop words.
Dictionary words are Han-only, so they are matched inside runs of Han text.

Without a dictionary every Han character is its own word; that case is a
single JVM regular expression.  With one, splitting is an inherently sequential
scan, so it runs in Python over Arrow batches.  Every stretch of a batch's Han
text is looked up at once, one length after the other, in a packed dictionary of
16 bytes for each word, which is shipped once per executor as a broadcast variable.

Longest matching splits some texts badly where words overlap.
:func:`best_split` instead weighs all splits against each other.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Han characters one by one, or runs of Latin letters and ASCII digits (JVM regex syntax).
HAN_CHAR_OR_LATIN_RUN = r"(\p{IsHan}|[\p{IsLatin}0-9]+)"
# Runs of Han characters (group 1) or of Latin letters and ASCII digits (group 2).
_RUNS = regex.compile(r"(\p{Han}+)|([\p{Latin}0-9]+)")

#: Lines whose characters are looked up at once; the lookup takes many times the memory of the text.
SLICE = 500

# Functions of this module run inside Python workers; ship them by value so the
# workers need only pandas and the regex module, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Lexicon:
    words: frozenset[str]
    stops: frozenset[str]
    longest: int


def segment(text: str | None, lexicon: Lexicon) -> list[str]:
    """Words of one line, in order, stop words removed."""
    if not text:
        return []
    out: list[str] = []
    words, stops, longest = lexicon.words, lexicon.stops, lexicon.longest
    for run in _RUNS.finditer(text.lower()):
        han = run.group(1)
        if han is None:
            token = run.group(2)
            if token not in stops:
                out.append(token)
            continue
        i, n = 0, len(han)
        while i < n:
            size = 1
            for length in range(min(longest, n - i), 1, -1):
                if han[i : i + length] in words:
                    size = length
                    break
            word = han[i : i + size]
            i += size
            if word not in stops:
                out.append(word)
    return out


class PackedWords:
    """A set of words as two 64-bit hashes each, in arrays sorted by the first."""

    def __init__(self, words: Iterable[str]):
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        self.lengths = sorted(by_length)
        hashes = [np.zeros((2, 0), np.uint64)]
        for length, same in by_length.items():
            points = np.array(same, f"U{length}").view(np.uint32).reshape(-1, length)
            start = np.zeros((2, len(same)), np.uint64)
            for k in range(length):
                start = self._extended(start, points[:, k])
            hashes.append(start)
        both = np.concatenate(hashes, axis=1)
        self.first, self.second = both[:, np.lexsort(both[::-1])]

    @staticmethod
    def _extended(hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Hashes of strings that go on with the given characters."""
        factors = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
        grown = (hashes + points.astype(np.uint64) + np.uint64(1)) * factors
        return grown ^ (grown >> np.uint64(29))

    def found(self, points: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
        """For each length of words, from the shortest, the places in a text where one starts."""
        hashes = np.zeros((2, len(points)), np.uint64)
        for length in range(1, max(self.lengths, default=0) + 1):
            hashes = self._extended(hashes[:, : max(0, len(points) - length + 1)], points[length - 1 :])
            if length in self.lengths:
                at = np.minimum(np.searchsorted(self.first, hashes[0]), len(self.first) - 1)
                yield length, np.flatnonzero((self.first[at] == hashes[0]) & (self.second[at] == hashes[1]))


def longest_match(size: int, lengths: list[list[int]]) -> list[int]:
    """Lengths of the words of a text, each the longest that starts where the one before ends."""
    out, i = [], 0
    while i < size:
        out.append(lengths[i][-1] if lengths[i] else 1)
        i += out[-1]
    return out


def best_split(size: int, lengths: list[list[int]]) -> list[int]:
    """Lengths of the words of the best split of a text of ``size`` characters.

    The best has the fewest one-character words, then the fewest words, then the longest last word, the longest
    last but one, and so on.  ``lengths[i]`` lists the lengths of the dictionary words that start at i.
    """
    best: list[tuple[int, int, int] | None] = [(0, 0, 0), *[None] * size]  # single characters, words, minus the last word's length
    for i in range(size):
        single, words, _ = best[i]
        for length in {1, *lengths[i]}:
            cost = (single + (length == 1), words + 1, -length)
            if best[i + length] is None or cost < best[i + length]:
                best[i + length] = cost
    out, i = [], size
    while i:
        out.append(-best[i][2])
        i -= out[-1]
    return out[::-1]


Split = Callable[[int, list[list[int]]], list[int]]


def segment_lines(lines: Iterable[str | None], packed: PackedWords, stops: frozenset[str], split: Split = longest_match) -> list[list[str]]:
    """Words of each line, in order, stop words removed; ``split`` decides how Han text is cut."""
    lines = list(lines)
    if len(lines) > SLICE:
        return [words for i in range(0, len(lines), SLICE) for words in segment_lines(lines[i : i + SLICE], packed, stops, split)]
    runs = [[(m[1], m[2]) for m in _RUNS.finditer(line.lower())] if line else [] for line in lines]
    han = [h for line in runs for h, _ in line if h is not None]
    text = "".join(han)
    ends = np.cumsum([0, *map(len, han)])
    lengths: list[list[int]] = [[] for _ in text]
    stop_of = np.repeat(ends[1:], np.diff(ends))
    for length, places in packed.found(np.frombuffer(text.encode("utf-32-le"), np.uint32)):
        for i in places[places + length <= stop_of[places]].tolist():
            lengths[i].append(length)
    out, at = [], 0
    for line in runs:
        words = []
        for chars, token in line:
            if chars is None:
                words.append(token)
                continue
            i = 0
            for length in split(len(chars), lengths[at : at + len(chars)]):
                words.append(chars[i : i + length])
                i += length
            at += len(chars)
        out.append([w for w in words if w not in stops])
    return out


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Read ``lexicon(word, kind)``: kind ``word`` entries are matched, ``stop`` entries removed."""
    entries = lexicon.where(F.col("kind").isin("word", "stop")).select("word", "kind")
    words: set[str] = set()
    stops: set[str] = set()
    for row in entries.toLocalIterator():
        if row.word:
            (words if row.kind == "word" else stops).add(row.word)
    longest = max((len(w) for w in words), default=1)
    return Lexicon(frozenset(words), frozenset(stops), longest)


def segment_words(spark: SparkSession, text: Column, lexicon: Lexicon, split: Split = longest_match) -> Column:
    """``array<string>`` of the words of ``text`` using ``lexicon``."""
    packed = PackedWords(lexicon.words)
    # Broadcast values use the standard pickler, so ship built-in types only.
    shipped = spark.sparkContext.broadcast((vars(packed), lexicon.stops))

    @F.pandas_udf(ArrayType(StringType()))
    def _segment(lines: pd.Series) -> pd.Series:
        arrays, stops = shipped.value
        words = PackedWords.__new__(PackedWords)
        vars(words).update(arrays)
        return pd.Series(segment_lines(lines, words, stops, split), dtype=object)

    return _segment(text)


def split_without_lexicon(text: Column) -> Column:
    """``array<string>``: every Han character and every Latin/digit run, in order (JVM only)."""
    return F.regexp_extract_all(F.lower(text), F.lit(HAN_CHAR_OR_LATIN_RUN), 1)
