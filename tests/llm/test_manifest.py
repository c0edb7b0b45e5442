"""The manifest against a tree built node by node."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from batchlens.llm.manifest import build_manifest, row_digest, verify_copies
from rows import ODD, documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def root_and_paths(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree over hashes, and what stands before and after each one's node on every level."""
    paths = [[] for _ in hashes]
    nodes = [(h, [i]) for i, h in enumerate(hashes)]
    while len(nodes) > 1:
        runs = [nodes[a : a + 8] for a in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(h for h, _ in run[:k]), "".join(h for h, _ in run[k + 1 :])))
        nodes = [(digest(*(h for h, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], paths


def by_hand(rows) -> list[tuple]:
    """``group, key, leaf, subroot, root, path`` of ``group, key, leaf``."""
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2]))
    names = list(dict.fromkeys(r[0] for r in order))
    trees = [root_and_paths([r[2] for r in order if r[0] == name]) for name in names]
    root, tops = root_and_paths([t[0] for t in trees])
    paths = [path + top for (_, paths), top in zip(trees, tops) for path in paths]
    return [(*r, trees[names.index(r[0])][0], root, path) for r, path in zip(order, paths)]


def test_groups_of_all_sizes(spark):
    sizes = {"a": 1, "b": 8, "ä": 9, None: 65, "c": 2, "d": 100, "": 3, **{f"x{i}": 1 for i in range(5)}}
    rows = [(name, i if i % 7 else None, digest(f"{name}{i // 2}")) for name, n in sizes.items() for i in range(n)]
    got = build_manifest(spark.createDataFrame(rows, "group string, key long, leaf string")).collect()
    flat = lambda r: (*r[:5], [tuple(p) for p in r[5]])
    assert sorted(map(repr, map(flat, got))) == sorted(map(repr, by_hand(rows)))


def test_altered_copies_fail(spark):
    docs = documents(spark, ODD).withColumn("received", F.when(F.col("doc_id") == 5, "other").when(F.col("doc_id") == 0, "").otherwise(F.col("text")))
    rows = verify_copies(docs).collect()
    assert sorted({r.doc_id for r in rows if not r.verified}) == [0, 5]
    source = docs.collect()
    leaves = [(r.lang, r.doc_id, digest(*(field(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")))) for r in source]
    want = [(key, leaf, subroot, root, digest(*(a + b for a, b in path))) for _, key, leaf, subroot, root, path in by_hand(leaves)]
    assert sorted(map(repr, ((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows))) == sorted(map(repr, want))


def test_one_row_and_none(spark):
    docs = documents(spark, ODD)
    one = docs.limit(1).select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), row_digest([F.col("text")]).alias("leaf"))
    row = build_manifest(one).first()
    assert row.leaf == row.subroot == row.root == digest("-") and row.path == []
    assert build_manifest(one.limit(0)).count() == 0
