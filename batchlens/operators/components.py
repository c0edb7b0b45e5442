"""Connected components of a graph given as edges, or as items that share groups.

The graph is rewritten in rounds of two steps until it no longer changes.  The
first step ties every larger neighbour of a node to the smallest node next to
it; the second does the same for the node itself and its smaller neighbours.
Each step keeps components connected and pulls edges towards their smallest
node, so long chains shrink by a factor per round instead of by one edge, and
the end state is one star per component around its smallest node.  There is no
limit on rounds: the loop ends when a round changes nothing.

Only minima are taken per node, never lists of neighbours, so a node with very
many neighbours is combined map-side and its join rows can be split.  Each
round is checkpointed to shared storage, so a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.materialize import checkpointed


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _round(edges: DataFrame) -> DataFrame:
    """One rewrite of ``u, v`` edges with u > v."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _lowest(both).select("u", F.least("u", "low").alias("low"))
    large = (
        both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    )
    small = large.join(_lowest(large), "u")
    return (
        small.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        .select("e.u", "e.v")
        .where("u > v")
        .distinct()
    )


def edge_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has an edge to another node.

    component is the smallest node reachable.  Edges may stand in either
    direction and repeat; loops and edges with a null end are ignored.
    """
    pairs = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    )
    current = checkpointed(pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct())
    size = F.struct(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)))
    before = current.agg(size.alias("s")).first()["s"]
    while before[0]:
        current = checkpointed(_round(current))
        after = current.agg(size.alias("s")).first()["s"]
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def connected_components(memberships: DataFrame, item: str, group: str) -> DataFrame:
    """``item, component, size``: component = smallest item of the component, size = its items.

    Two items are linked when they share a group.  Each group becomes a star
    around its smallest item, so no item pairs are built.
    """
    rows = checkpointed(memberships.select(F.col(item).alias("item"), F.col(group).alias("grp")).distinct())
    centre = rows.groupBy("grp").agg(F.min("item").alias("centre"))
    linked = edge_components(rows.join(centre, "grp"), "item", "centre")
    labels = (
        rows.select("item").distinct()
        .join(linked.withColumnRenamed("node", "item"), "item", "left")
        .select("item", F.coalesce("component", "item").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("item").alias(item), "component", "size")
