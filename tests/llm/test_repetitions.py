"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np

from batchlens.llm.repetitions import find_repetitions, periodic_runs, repetition_digests, runs_of_stretches, repetitive_stretches
from rows import ODD, documents, text


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Stretches of six words or more that hold their smallest period four times or more and can't be extended."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(6, 4 * period):
                found.setdefault((start, stop - start + period), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic(rng: random.Random) -> list[int]:
    """A few letters, some of them repeating from a place on."""
    words = [rng.randint(0, rng.randint(1, 4)) for _ in range(rng.randint(1, 70))]
    start, period = rng.randrange(len(words)), rng.randint(1, 9)
    stop = rng.randint(start, len(words))
    return [words[start + (i - start) % period] if start <= i < stop and start + period <= len(words) else w for i, w in enumerate(words)]


def test_runs_of_random_sequences():
    rng = random.Random(8)
    texts = [periodic(rng) for _ in range(2000)]
    for words in texts:
        assert list(map(tuple, periodic_runs(np.array(words)).tolist())) == all_runs(words)
    codes, first = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    found = np.concatenate(list(runs_of_stretches(codes, repetitive_stretches(codes, first)))).tolist()
    assert found == [[a + start, length, period] for a, words in zip(first.tolist(), texts) for start, length, period in all_runs(words)]


def test_documents_with_odd_rows(spark):
    rng = random.Random(9)
    texts = [*ODD, "la " * 9, "A a " * 30, "say it again " * 4 + "once", text(3, 30) + "\n" + (text(4, 50) + "\t") * 5, *(" ".join(map(str, periodic(rng))) for _ in range(50))]
    docs = documents(spark, texts)
    got = find_repetitions(docs).collect()
    assert len(got) == docs.count()
    sources = {i: t for i, t in enumerate(texts)} | {None: "no id here at all"}
    for r in got:
        words = (sources[r.doc_id] or "").encode().split()
        runs = all_runs(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in again)
    assert find_repetitions(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    """Of the runs below, two hold their period six times."""
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c d e f d e f d e f d e f d e f d e f"), (2, None)], "doc_id long, text string")
    one, two = repetition_digests(find_repetitions(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 8, 6, 1, 6000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
