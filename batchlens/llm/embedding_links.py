"""Near-duplicate vectors by random rotation and one-bit codes with stored correction factors.

Each vector is turned by the same random rotation and kept as the signs of its
coordinates, with the inner product between the vector and those signs as its
correction factor.  Signs, factor and another vector's rounded coordinates give
an unbiased estimate of the cosine and a bound on its error.  Vectors meet in
tables of random sign patterns; only pairs whose bound still allows the wanted
cosine tie their vectors into one family, and families are computed exactly,
in double precision.  Patterns get longer, and tables more, as the largest
label grows, so that unrelated vectors seldom meet and similar ones are missed
with a probability of at most MISSED for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.arrow_text import groups
from batchlens.llm.families import Union, into_cells
from batchlens.operators.components import edge_components
from batchlens.operators.materialize import checkpointed
from batchlens.sources.tables import read_table

#: Chance that a pair just at the threshold shares no table.
MISSED = 0.02
#: Standard errors that the bound of an estimate allows for.
ERRORS = 3.0
#: Vectors of one pattern compared by code; where more meet, all count as one family.
COMPARED = 4096
#: Vectors in one block of a family; two blocks meet in one task.
BLOCK_VECTORS = 4096


def table_plan(largest: int, cosine: float) -> tuple[int, int]:
    """``tables, bits`` of each pattern for groups of up to ``largest`` vectors."""
    bits = max(8, math.ceil(math.log2(max(largest, 2))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-agree))) if agree < 1 else 1, bits


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose lists are equally long, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)  # very large and very small values stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _encode(tables: int, bits: int, seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            sizes = batch.column("dimensions").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                if size not in turns:
                    random = np.random.default_rng((seed, size))
                    turns[size] = np.linalg.qr(random.standard_normal((size, size)))[0], random.standard_normal((size, tables * bits))
                rotation, planes = turns[size]
                vectors = as_matrix(rows.column("embedding"))
                turned = vectors @ rotation
                sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
                patterns = sides @ (1 << np.arange(bits, dtype=np.int64)) + (np.arange(tables, dtype=np.int64) << bits)
                scale = np.abs(turned).max(1)
                small = np.round(turned / scale[:, None] * 127).astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("vec_id"), rows.column("label"), rows.column("dimensions"),
                        pa.array([c.tobytes() for c in np.packbits(turned > 0, axis=1)], pa.binary()),
                        pa.array(np.abs(turned).sum(1) / math.sqrt(size)), pa.array([c.tobytes() for c in small], pa.binary()), pa.array(scale / 127),
                        pa.ListArray.from_arrays(np.arange(0, patterns.size + 1, tables, dtype=np.int32), patterns.ravel()),
                    ],
                    ["vec_id", "label", "dimensions", "signs", "factor", "rounded", "scale", "patterns"],
                )

    return run


def _ties(cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, anchor = None, None
        for rows in groups(batches, ["bucket", "dimensions"], COMPARED):
            ids, key = rows.column("vec_id").to_numpy(), (rows.column("bucket")[0].as_py(), rows.column("dimensions")[0].as_py())
            if key == last or len(ids) >= COMPARED:
                anchor = anchor if key == last else ids[0]
                roots = np.full(len(ids), anchor)
            elif len(ids) > 1:
                size = key[1]
                signs = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in rows.column("signs").to_pylist()]), axis=1)[:, :size] * 2.0 - 1
                rounded = np.stack([np.frombuffer(x, np.int8) for x in rows.column("rounded").to_pylist()]) * rows.column("scale").to_numpy()[:, None]
                factor = rows.column("factor").to_numpy()
                slack = ERRORS * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, size - 1))
                highest = signs @ rounded.T / math.sqrt(size) / factor[:, None] + slack[:, None]
                found = Union(len(ids))
                for i, j in np.argwhere(np.triu((highest >= cosine) & (highest.T >= cosine), 1)).tolist():
                    found.join(i, j)
                roots = ids[found.roots()]
            else:
                roots = ids
            last = key
            tied = roots != ids
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(roots[tied])], ["vec_id", "root"])

    return run


def _links(cosine: float):
    """Exact cosines inside each cell: how many vectors each one links with, and the smallest one connected to it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, ["family", "low", "high"]):
            rows = rows.sort_by("vec_id")
            ids, blocks, copies = (rows.column(c).to_numpy() for c in ("vec_id", "block", "copies"))
            vectors = as_matrix(rows.column("embedding"))
            across = rows.column("low")[0].as_py() != rows.column("high")[0].as_py()
            found, linked = Union(len(ids)), np.zeros(len(ids), np.int64)
            for a in range(0, len(ids), 512):
                near = vectors[a : a + 512] @ vectors.T >= cosine
                near[np.arange(len(near)), a + np.arange(len(near))] = False
                if across:
                    near &= blocks[a : a + 512, None] != blocks
                linked[a : a + 512] = near @ copies
                for i in range(len(near)):
                    partners = np.flatnonzero(near[i])
                    apart = partners[found.parent[partners] != found.find(a + i)]
                    for j in apart.tolist():
                        found.join(a + i, j)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[found.roots()]), pa.array(linked)], ["vec_id", "root", "linked"])

    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, seed: int = 11) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Two vectors link when their labels are equal and not null and their cosine is ``cosine`` or more.
    Vectors that are null, zero, empty, or hold null or non-finite components link with nothing, and
    neither do vectors of different lengths or rows with a null vec_id.  Equal vectors are compared once
    and counted as often as they occur.  component_id is the smallest vec_id reachable over links, and
    kept marks that row.  Rows that share a vec_id each count as a vector; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    value = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", value) & F.exists("embedding", lambda x: x != 0)
    content = [F.xxhash64("label", "embedding").alias("one"), F.hash("embedding", "label").alias("two")]
    tagged = rows.select("*", F.coalesce(usable, F.lit(False)).alias("usable"), *content)
    same = ["one", "two"]
    first = F.min_by(F.struct("label", "embedding"), "vec_id").alias("first")
    distinct = checkpointed(
        tagged.where("usable").groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), first)
        .select("vec_id", "copies", *same, "first.label", "first.embedding", F.size("first.embedding").alias("dimensions"))
    )
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    label = distinct.schema["label"].dataType.simpleString()
    coded = distinct.select("vec_id", "label", "embedding", "dimensions").mapInArrow(
        _encode(*table_plan(largest, cosine), seed),
        f"vec_id long, label {label}, dimensions int, signs binary, factor double, rounded binary, scale double, patterns array<long>",
    )
    met = coded.withColumn("pattern", F.explode("patterns")).withColumn("bucket", F.xxhash64("label", "pattern"))
    ties = (
        met.select("bucket", "dimensions", "vec_id", "signs", "factor", "rounded", "scale")
        .repartition("bucket").sortWithinPartitions("bucket", "dimensions")
        .mapInArrow(_ties(cosine), "vec_id long, root long")
    )
    families = edge_components(ties, "vec_id", "root").select(F.col("node").alias("id"), F.col("component").alias("family"), F.lit(1).alias("weight"))
    cells = into_cells(families, BLOCK_VECTORS).withColumnRenamed("id", "vec_id")
    links = checkpointed(
        distinct.select("vec_id", "copies", "embedding").join(cells, "vec_id")
        .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
        .select("vec_id", "copies", "embedding", "family", "block", "low", "high")
        .mapInArrow(_links(cosine), "vec_id long, root long, linked long")
    )
    roots = edge_components(links, "vec_id", "root").withColumnRenamed("node", "vec_id")
    counts = links.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    classes = (
        distinct.select("vec_id", "copies", *same).join(counts, "vec_id", "left").join(roots, "vec_id", "left")
        .select(*same, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "vec_id").alias("root"), F.lit(True).alias("usable"))
    )
    out = tagged.join(classes, [*same, "usable"], "left").select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the same label that point almost the same way, and the one to keep of each group."""
    return similar_vectors(read_table(spark, root, "embeddings"))
