"""Text joins, vector links and fingerprints against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from batchlens.llm import embedding_links, families, fingerprints, shingle_join
from rows import ODD, documents, text


def shingles(value, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and linked(i, j) and find(i) != find(j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def edited(seed, words, changes):
    rng = random.Random(seed)
    out = text(seed // 20, words).split()
    for _ in range(changes):
        out[rng.randrange(words)] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("block, percent, length", [(shingle_join.BLOCK_SHINGLES, 90, 3), (900, 90, 3), (shingle_join.BLOCK_SHINGLES, 80, 5)])
def test_text_components(spark, monkeypatch, block, percent, length):
    """A small block size spreads families over several tasks."""
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(shingle_join, "BLOCK_SKETCHED", block)
    texts = [*ODD, *(edited(s, 12 + 30 * (s // 20 % 5), s % 5) for s in range(140))]
    texts += [text(s // 9, 300 - 60 * (s % 3) + s // 20) for s in range(90)]  # some are the beginning of others
    sets = {i: shingles(t, length) for i, t in enumerate(texts)}
    alike = lambda i, j: bool(sets[i] and sets[j]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    want = components(list(sets), alike)
    docs = documents(spark, texts)
    got = shingle_join.similar_text_components(docs, percent, length).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(got) == docs.count() and [r.component_id for r in got if r.doc_id is None] == [None]


def test_sketches_keep_similar_sets_together_and_others_apart():
    """Sets of many sizes, each beside a similar one; all share one passage, as boilerplate does."""
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 1 << 63, 40, np.uint64)
    sets = []
    for n in (150, 500, 511, 513, 1000, 1030, 4000):
        one = rng.integers(0, 1 << 63, n, np.uint64)
        sets += [np.append(passage, one), np.append(passage, one[n // 10 :])]
    sizes, sketches = np.array([len(s) for s in sets]), [shingle_join.whole_sketch(s) for s in sets]
    pairs = [i // 2 * 2 for i in range(len(sets))]
    assert shingle_join.may_link(sizes, sketches, 80).tolist() == pairs
    assert shingle_join.may_link(sizes, sketches, 80, np.arange(len(sets)) % 2).tolist() == pairs
    assert shingle_join.may_link(sizes, sketches, 80, np.zeros(len(sets))).tolist() == list(range(len(sets)))


def test_copies_and_rows_without_id_bring_no_keys():
    """Keys are most of what the join moves; one of equal texts brings them for all."""
    one, two = text(1, 300), text(2, 300)
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([None, 4, 2, 3, 9], pa.int64()), "text": [one, one, two, one.upper(), two]})
    (found,) = shingle_join._sketch(90, 3)([batch])
    assert [len(p) > 0 for p in found.column("parts").to_pylist()] == [False, True, True, False, False]
    assert len(set(found.column("set_one").to_pylist())) == 2


def test_one_id_with_a_copy_and_a_text_of_its_own(spark):
    """The second text of document 5 is found beside that of document 1, though its first one is a copy."""
    own = text(3, 400)
    rows = [(3, text(1, 200)), (5, text(1, 200)), (5, own), (1, own + " more")]
    got = shingle_join.similar_text_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (3, 3), (5, 3), (5, 1)}


def test_text_components_of_nothing(spark):
    assert shingle_join.similar_text_components(documents(spark, ODD).limit(0)).count() == 0


@pytest.mark.parametrize("block", [embedding_links.BLOCK_VECTORS, 7])
def test_vector_links(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + rng.standard_normal(16) * 0.16).tolist() for i in range(150)]
    rows = [(i, v, i % 2, "x") for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0, "x"), (201, [0.0] * 16, 0, "x"), (202, None, 0, "x"), (203, [1.0, None], 0, "x"), (204, [float("nan")] * 16, 0, "x"), (205, vectors[0], None, "x"), (206, [1.0], 0, "x"), (207, [], 0, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, bucket string")
    known = {i: (np.array(v, np.float32).astype(float), l) for i, v, l, _ in rows if i <= 200}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    link = lambda i, j: i != j and known[i][1] == known[j][1] and cosine(known[i][0], known[j][0]) >= 0.93
    want = components(list(known), link)
    got = {r.vec_id: r for r in embedding_links.similar_vectors(table).collect()}
    assert len(got) == len(rows)
    links = {i: sum(link(i, j) for j in known) for i in known}
    found = sum(got[i].n_links for i in known)
    assert found >= 0.9 * sum(links.values()) and all(got[i].n_links <= links[i] for i in known)
    assert sum(got[i].component_id == want[i] for i in known) >= 0.9 * len(known)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(201, 208))
    assert embedding_links.similar_vectors(table.limit(0)).count() == 0


def test_cells_let_every_pair_meet(spark):
    members = spark.range(60).select("id", F.lit(1).alias("family"), F.lit(10).alias("weight"))
    met = {}
    for r in families.into_cells(members, 100).collect():
        met.setdefault((r.low, r.high), set()).add(r.id)
    assert len(met) > 3 and all(any({i, j} <= c for c in met.values()) for i in range(60) for j in range(60))


def test_fingerprints(spark):
    texts = [*ODD[1:], text(1, 900), text(1, 900) + " " + text(9, 300)]
    pairs = spark.createDataFrame([(a or "", b or "") for a in texts for b in texts[-3:]], "a string, b string")
    x, y = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    parts = fingerprints.merged(x, y)
    rows = pairs.select("a", "b", fingerprints.resemblance(x, y).alias("r"), fingerprints.containment(x, y).alias("c"), fingerprints.distinct_shingles(parts).alias("n")).collect()
    for r in rows:
        a, b = shingles(r.a, 5), shingles(r.b, 5)
        assert abs(r.r - len(a & b) / max(1, len(a | b))) < 0.15
        assert abs(r.c - (len(a & b) / len(a) if a else 1)) < 0.2
        assert abs(r.n - len(a | b)) <= 0.25 * len(a | b)


def test_next_document_goes_around(spark):
    docs = spark.createDataFrame([(i * i, f"t{i}") for i in range(40)], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_document(docs).where("not guest").collect()}
    assert got == {i * i: f"t{(i + 1) % 40}" for i in range(40)}
    assert fingerprints.with_next_document(docs.limit(0)).count() == 0
