"""Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

Rows become leaves, and up to eight neighbouring nodes hash to their parent,
first within each group of rows, then over the groups.  A level is made by a
slot pivot: conditional aggregates spread each parent's children into eight
columns.  Their concatenation hashes to the parent; leaving out a node's own
column gives its siblings.  On the way down these siblings add up to the path
from a node to the root, so a parent's path is made once, not once for each row
below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.positions import with_position
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table

#: Children of one parent.
FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]
#: What a document's leaf is made of.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and itself, or ``-`` if null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    """A copy of df on shared storage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def slot_pivot(nodes: DataFrame) -> DataFrame:
    """Parents of all nodes that aren't alone in their tree: ``tree, size, place, slot0..slot7, hash``."""
    spread = [F.max(F.when(F.col("place") % FANOUT == i, F.col("hash"))).alias(c) for i, c in enumerate(SLOTS)]
    above = nodes.where("size > 1").groupBy("tree", "size", F.expr(f"place div {FANOUT}").alias("parent")).agg(*spread)
    return above.select("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.col("parent").alias("place"), *SLOTS, F.sha2(F.concat_ws("", *SLOTS), 256).alias("hash"))


def siblings(slot: Column) -> Column:
    """The hashes before and after a node's own slot among its parent's."""
    side = lambda there: F.concat(*(F.when(there(i), F.coalesce(c, F.lit(""))).otherwise("") for i, c in enumerate(SLOTS)))
    return F.struct(side(lambda i: slot > i).alias("before"), side(lambda i: slot < i).alias("after"))


def paths_to_roots(nodes: DataFrame, largest: int) -> DataFrame:
    """``tree, place, root, path`` for stored nodes ``tree, size`` (of the tree), ``place`` (from 0), ``hash``.

    The largest tree has ``largest`` nodes.
    """
    if largest < 2:
        return nodes.select("tree", "place", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    parents = stored(slot_pivot(nodes), "manifest-level")
    above = parents.drop("size", "hash").join(paths_to_roots(parents.drop(*SLOTS), -(-largest // FANOUT)), ["tree", "place"]).withColumnRenamed("place", "parent")
    below = nodes.withColumn("parent", F.when(F.col("size") > 1, F.expr(f"place div {FANOUT}"))).join(above, ["tree", "parent"], "left")
    path = F.when(F.col("parent").isNull(), F.array()).otherwise(F.concat(F.array(siblings(F.col("place") % FANOUT)), "path"))
    return below.select("tree", "place", F.coalesce("root", "hash").alias("root"), path.alias("path"))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``path`` to rows with ``group, key, leaf``.

    Within a group, leaves stand by key and, where keys repeat, by their hash; groups stand in their own order;
    null comes first in both.  path holds, from the row up, the hashes before and after the node on each level;
    equal rows are leaves of their own.  An empty table gives no rows.  Other columns stay, unless they are named
    ``subroot, root, path`` or as the working columns ``place, tree, first, size``.
    """
    ordered = with_position(stored(leaves, "manifest-leaves"), ["group", "key", "leaf"], "place")
    groups = with_position(ordered.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size")), "first", "tree")
    groups = groups.select(F.col("group").alias("of"), "first", "size", (F.col("tree") - 1).alias("tree"))
    rows = stored(ordered.join(groups, F.col("group").eqNullSafe(F.col("of"))).withColumn("place", F.col("place") - F.col("first")).drop("of", "first"), "manifest-rows")

    trees, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    inner = paths_to_roots(rows.select("tree", "size", "place", F.col("leaf").alias("hash")), largest).withColumnRenamed("root", "subroot")
    tops = stored(inner.where("place = 0").select(F.col("tree").alias("place"), F.col("subroot").alias("hash")), "manifest-groups")
    outer = paths_to_roots(tops.select(F.lit(0).alias("tree"), F.lit(trees).alias("size"), "place", "hash"), trees)
    outer = outer.select(F.col("place").alias("tree"), "root", F.col("path").alias("rest"))
    found = rows.join(inner, ["tree", "place"]).join(outer, "tree").withColumn("path", F.concat("path", "rest"))
    return found.select(*leaves.columns, "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the path beside it."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def verify_copies(docs: DataFrame) -> DataFrame:
    """Check the copy of each document's text in ``received`` against the manifest of the documents.

    Needs ``doc_id, source, lang, n_chars, text, received``; documents are grouped by language and stand by id.
    A copy verifies if its leaf and the document's path lead to the manifest's root.  Null texts and copies
    count as missing values, which differ from empty ones; very long texts are hashed whole; repeated ids
    and rows are leaves of their own; other columns are ignored.
    """
    leaf, copy = (row_digest([F.col(c) for c in (*DOCUMENT_COLUMNS[:-1], text)]) for text in ("text", "received"))
    copy = F.when(F.col("received").eqNullSafe(F.col("text")), F.col("leaf")).otherwise(copy)
    leaves = docs.withColumn("leaf", leaf).select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), "leaf", copy.alias("copy"))
    rows = build_manifest(leaves).withColumn("folded_root", folded_root(F.col("copy"), F.col("path")))
    return rows.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the documents table: each document's leaf, its group's root, the root and its path."""
    docs = read_table(spark, root, "documents")
    leaves = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), row_digest([F.col(c) for c in DOCUMENT_COLUMNS]).alias("leaf"))
    return build_manifest(leaves).withColumnsRenamed({"group": "lang", "key": "doc_id"})
