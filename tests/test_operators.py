"""Generic operators against brute-force versions on generated rows, under repartitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.operators.approx import frequent_items
from batchlens.operators.positions import with_position, zip_by_position
from batchlens.operators.relational import first_n_per_key, top_k

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Keys drawn from a tiny alphabet so that one key often holds most rows.
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", ""]), st.integers(-5, 5)), min_size=0, max_size=60)


def _frame(spark, data, parts):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(data)], "k string, v long, seq long")
    return df.repartition(parts)


@SETTINGS
@given(data=rows, n=st.integers(1, 4), parts=st.integers(1, 5))
def test_first_n_per_key(spark, data, n, parts):
    got = {(r.k, r.seq) for r in first_n_per_key(_frame(spark, data, parts), "k", ["v", "seq"], n).collect()}
    want = set()
    for key in {k for k, _ in data}:
        ordered = sorted((v, i) for i, (k, v) in enumerate(data) if k == key)
        want |= {(key, i) for _, i in ordered[:n]}
    assert got == want


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_positions_follow_the_order(spark, data, parts):
    got = [(r.pos, r.seq) for r in with_position(_frame(spark, data, parts), ["v", "seq"]).orderBy("pos").collect()]
    want = sorted(range(len(data)), key=lambda i: (data[i][1], i))
    assert got == [(p + 1, i) for p, i in enumerate(want)]


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_positions_within_groups(spark, data, parts):
    got = {r.seq: r.pos for r in with_position(_frame(spark, data, parts), ["v", "seq"], within="k").collect()}
    want = {}
    for key in {k for k, _ in data}:
        ordered = sorted((v, i) for i, (k, v) in enumerate(data) if k == key)
        want.update({i: p + 1 for p, (_, i) in enumerate(ordered)})
    assert got == want


@SETTINGS
@given(data=rows, skip=st.integers(0, 3))
def test_zip_by_position(spark, data, skip):
    left = spark.createDataFrame([(i, f"l{i}") for i in range(len(data))], "ls long, label string")
    right = spark.createDataFrame([(i, f"r{i}") for i in range(len(data))], "rs long, probe string")
    got = sorted((r.pos, r.label, r.probe) for r in zip_by_position(left, right, "ls", "rs", right_skip=skip).collect())
    n = len(data)
    assert got == [(i + 1, f"l{i}", f"r{i + skip}") for i in range(max(0, n - skip))]


@SETTINGS
@given(data=rows, k=st.integers(1, 5))
def test_top_k(spark, data, k):
    df = _frame(spark, data, 3)
    got = [(r.rank, r.seq) for r in top_k(df, [F.desc("v"), F.asc("seq")], k).orderBy("rank").collect()]
    want = sorted(range(len(data)), key=lambda i: (-data[i][1], i))[:k]
    assert got == [(p + 1, i) for p, i in enumerate(want)]


def test_frequent_items_bounds_with_a_hot_item(spark):
    # One item holds a third of the rows; a long tail of rare items fills the rest.
    items = ["hot"] * 3000 + [f"w{i % 50}" for i in range(3000)] + [f"rare{i}" for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(7)
    counts = Counter(items)
    n = len(items)
    phi, eps = 0.004, 0.002
    got = {r.item: r.n_est for r in frequent_items(df, "item", phi, eps).collect()}
    for item, c in counts.items():
        if c >= phi * n:
            assert item in got
    for item, est in got.items():
        assert counts[item] >= (phi - eps) * n
        assert counts[item] - eps * n <= est <= counts[item]


def test_hot_key_is_cut_before_the_shuffle(spark):
    import contextlib
    import io

    # One key holds a third of all rows.
    data = [("hot", i) for i in range(3000)] + [(f"k{i % 300}", i) for i in range(6000)]
    df = spark.createDataFrame(data, "k string, v long").repartition(8)
    limited = first_n_per_key(df, "k", "v", 5)
    got = Counter(r.k for r in limited.collect())
    assert got["hot"] == 5 and len(got) == 301 and all(n == 5 for n in got.values())
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        limited.explain()
    plan = buffer.getvalue()
    assert plan.index("WindowGroupLimit") < plan.rindex("Partial") and "Exchange" in plan


def test_positions_survive_files_read_in_many_splits(spark):
    data = [(f"k{i % 7}", (i * 7919) % 10007, i) for i in range(20000)]
    df = spark.createDataFrame(data, "k string, v long, seq long").repartition(3)
    saved = {key: spark.conf.get(key, None) for key in ("parquet.block.size", "spark.sql.files.maxPartitionBytes")}
    spark.conf.set("parquet.block.size", "8192")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = with_position(df, ["v", "seq"])
        assert numbered.rdd.getNumPartitions() > 3
        got = [(r.pos, r.seq) for r in numbered.orderBy("pos").collect()]
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    want = sorted(range(len(data)), key=lambda i: (data[i][1], i))
    assert got == [(p + 1, i) for p, i in enumerate(want)]
