"""New word candidates against reference SQL, and on a made-up text counted by hand."""

from __future__ import annotations

import pytest

from batchlens.plans import new_words as N
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_match_reference_sql(spark, data_root, folder):
    assert_same_rows(N.new_word_candidates(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", N.NEW_WORDS_SQL)


def test_common_beginnings_are_spread_with_the_same_counts(spark, data_root, monkeypatch):
    monkeypatch.setattr(N, "BEGINNING_TOGETHER", 100)
    folder = f"{data_root}/sf0.01"
    assert N.common_beginnings(N.read_table(spark, folder, "prose_lines"), 100)
    assert_same_rows(N.new_word_candidates(spark, folder), folder, N.NEW_WORDS_SQL)


def test_overlaps_and_neighbours(spark):
    # Made-up lines: the string 山水 stands three times, 水水 overlaps itself.
    lines = spark.createDataFrame([("火山水木",), ("山水,水水水",), ("a山水木",), (None,)], "line string")
    lexicon = spark.createDataFrame([("水木", "word")], "word string, kind string")
    got = {r.word: r for r in N.new_words(lines, lexicon, 2, 3).collect()}
    assert set(got) == {"山水", "水水", "山水木"}
    assert (got["山水"].n, got["山水"].before_chars, got["山水"].after_chars) == (3, 1, 1)
    assert got["山水"].cohesion == pytest.approx(3 * 12 / (3 * 6))
    assert (got["水水"].n, got["水水"].before_chars) == (2, 1)


def test_rare_strings_are_neither_stored_nor_counted_in_few_tasks(spark, monkeypatch):
    """Most strings of a text are rare, so tasks that held or stored them all would need many times its size."""
    lines = spark.createDataFrame([("火山水木",), ("山水,水水水",), ("a山水木",)], "line string")  # made-up text
    stored = []
    monkeypatch.setattr(N, "checkpointed", lambda df: stored.append(df) or df)
    monkeypatch.setattr(N, "CHARACTERS_TOGETHER", 2)
    found = N.new_words(lines, spark.createDataFrame([], "word string"), 2, 3)
    assert {r.word for r in found.collect()} == {"山水", "水水", "水木", "山水木"}
    assert {r.word for df in stored for r in df.collect() if len(r.word) > 1} == {"山水", "水水", "水木", "山水木"}
    assert stored[-1].rdd.getNumPartitions() == 7  # 12 characters


def test_neighbours_at_edges_and_beyond_sixteen_bits(spark):
    # Made-up lines: 𠀀 takes two UTF-16 units, as does the emoji, which is no Han character; one line repeats, one is empty.
    lines = spark.createDataFrame([("𠀀中国𠀀",), ("😀中国人",), ("中国",), ("中国",), ("",), (None,), ("x\n中国",)], "line string")
    got = {tuple(r) for r in N.han_string_counts(lines, 3, 2).where("n > 1 or word = '𠀀中'").collect()}
    assert got == {("中国", 5, 1, 2), ("𠀀中", 1, 0, 1)}
    assert {r.word: r.n for r in N.han_character_counts(lines).collect()} == {"𠀀": 2, "中": 5, "国": 5, "人": 1}
    assert not N.new_words(lines.limit(0), spark.createDataFrame([], "word string")).collect()
