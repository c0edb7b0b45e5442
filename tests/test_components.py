"""Connected components of outfit items, checked against a local union-find."""

from __future__ import annotations

import pytest

from batchlens.operators.components import connected_components, edge_components
from batchlens.plans import retail as RT


def _union_find(groups):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        members = list(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: (min(c), len(c)) for c in comps.values() for x in c}


def test_chain_and_singletons(spark):
    rows = [(1, "d"), (1, "c"), (2, "c"), (2, "b"), (3, "b"), (3, "a"), (4, "z"), (5, "y"), (5, "y")]
    df = spark.createDataFrame(rows, "grp long, item string")
    got = {r.item: (r.component, r.size) for r in connected_components(df, "item", "grp").collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "z": ("z", 1), "y": ("y", 1)}


def test_long_chain_with_rising_ids_is_one_component(spark):
    chain = [0, *range(200, 1, -1)]
    rows = [(k, x) for k, pair in enumerate(zip(chain, chain[1:])) for x in pair]
    df = spark.createDataFrame(rows, "grp long, item long")
    got = connected_components(df, "item", "grp").collect()
    assert {(r.component, r.size) for r in got} == {(0, 200)} and len(got) == 200


def test_edges_with_loops_nulls_repeats_and_none_at_all(spark):
    rows = [(3, 2), (2, 3), (2, 1), (7, 7), (None, 4), (9, 8), (9, 8)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = {r.node: r.component for r in edge_components(df, "a", "b").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}
    assert edge_components(df.limit(0), "a", "b").count() == 0


@pytest.mark.parametrize("root_name", ["sf", "odd"])
def test_components_match_union_find(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    members = RT.outfit_members(spark, root).select("seq", "item_id").collect()
    groups = {}
    for r in members:
        groups.setdefault(r.seq, []).append(r.item_id)
    want = _union_find(groups)
    got = {r.item_id: (r.component, r.size) for r in RT.outfit_item_components(spark, root).collect()}
    assert got == want
