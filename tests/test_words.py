"""Segmentation and word counts: hand-made lines, both segmentation paths, sketches."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchlens.functions.segment import Lexicon, PackedWords, best_split, load_lexicon, segment, segment_lines
from batchlens.plans import words as Wd
from batchlens.sources.tables import read_table
from oracle import assert_same_rows

# Made-up dictionary and text for the test.
LEX = Lexicon(frozenset({"研究", "研究生", "生命", "起源", "数据"}), frozenset(), 3)


def test_greedy_longest_match():
    assert segment("研究数据 Spark", LEX) == ["研究", "数据", "spark"]
    assert segment("数据，spark 4", LEX) == ["数据", "spark", "4"]
    assert segment("研究生命起源", LEX) == ["研究生", "命", "起源"]


def test_runs_and_dropped_characters():
    assert segment("ＡＢｃ１２ab12 x86", LEX) == ["ａｂｃ", "ab12", "x86"]
    assert segment("   ", LEX) == [] and segment("", LEX) == [] and segment(None, LEX) == []
    assert segment("，。！？", LEX) == []


def test_stop_words_removed_before_positions():
    lex = Lexicon(LEX.words, frozenset({"的", "the"}), 3)
    assert segment("The数据的研究", lex) == ["数据", "研究"]


def test_lexicon_paths_agree_without_entries(spark, sf):
    lines = read_table(spark, sf, "prose_lines")
    empty = spark.createDataFrame([], "word string, kind string")
    with_udf = Wd.exploded(Wd.segmented(spark, lines, empty)).select("seq", "pos", "word")
    jvm = Wd.exploded(Wd.segmented(spark, lines, None)).select("seq", "pos", "word")
    assert with_udf.exceptAll(jvm).count() == 0 and jvm.exceptAll(with_udf).count() == 0


def test_word_count_matches_local_segmentation(spark, sf):
    lex = load_lexicon(read_table(spark, sf, "lexicon"))
    expected = Counter(w for r in read_table(spark, sf, "prose_lines").collect() for w in segment(r.line, lex))
    got = {r.word: r.n for r in Wd.chinese_word_count(spark, sf).collect()}
    assert got == dict(expected)


def test_segment_text_positions(spark, odd):
    lex = load_lexicon(read_table(spark, odd, "lexicon"))
    expected = {
        (r.seq, i, w) for r in read_table(spark, odd, "prose_lines").collect() for i, w in enumerate(segment(r.line, lex))
    }
    got = {tuple(r) for r in Wd.segment_text(spark, odd).collect()}
    assert got == expected


def test_counts_by_file_sum_to_totals(spark, sf):
    per_file = Wd.word_count_by_file(spark, sf).groupBy("word").agg(F.sum("n").alias("n"))
    total = Wd.chinese_word_count(spark, sf)
    assert per_file.exceptAll(total).count() == 0 and total.exceptAll(per_file).count() == 0


def test_top_k_is_head_of_counts(spark, sf):
    counts = sorted(((r.n, r.word) for r in Wd.chinese_word_count(spark, sf).collect()), key=lambda t: (-t[0], t[1]))
    got = [(r.rank, r.word, r.n) for r in Wd.word_top_k(spark, sf).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (n, w) in enumerate(counts[:1000])]


@pytest.mark.parametrize("root_name", ["sf", "odd"])
def test_without_lexicon_matches_reference_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_rows(Wd.word_count_without_lexicon(spark, root), root, Wd.WORD_COUNT_WITHOUT_LEXICON_SQL)


def test_distinct_words_estimate(spark, sf):
    row = Wd.distinct_words_approx(spark, sf).first()
    exact = Wd.chinese_word_count(spark, sf).count()
    assert abs(row.words - exact) <= 0.02 * exact
    assert row.lines == read_table(spark, sf, "prose_lines").count()


def test_heavy_hitters_guarantees(spark, sf):
    counts = {r.word: r.n for r in Wd.chinese_word_count(spark, sf).collect()}
    n_total = sum(counts.values())
    phi, eps = 0.001, 0.0001
    got = {r.word: r.n_est for r in Wd.word_heavy_hitters_approx(spark, sf).collect()}
    for word, n in counts.items():
        if n >= phi * n_total:
            assert word in got
    for word, est in got.items():
        assert counts[word] >= (phi - eps) * n_total
        assert abs(est - counts[word]) <= eps * n_total


def test_written_counts(spark, sf, out_dir):
    Wd.write_chinese_word_count(spark, sf, f"{out_dir}/w")
    lines = spark.read.text(f"{out_dir}/w").collect()
    got = dict(ln.value.split("\t") for ln in lines)
    want = {r.word: str(r.n) for r in Wd.chinese_word_count(spark, sf).collect()}
    assert got == want


SQL_QUERIES = [
    (Wd.chinese_word_count, Wd.CHINESE_WORD_COUNT_SQL),
    (Wd.segment_text, Wd.SEGMENT_TEXT_SQL),
    (Wd.word_count_by_file, Wd.WORD_COUNT_BY_FILE_SQL),
    (Wd.word_top_k, Wd.WORD_TOP_K_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_QUERIES, ids=[q.__name__ for q, _ in SQL_QUERIES])
@pytest.mark.parametrize("root_name", ["sf", "odd"])
def test_segmentation_matches_recursive_reference_sql(spark, request, root_name, query, sql):
    root = request.getfixturevalue(root_name)
    assert_same_rows(query(spark, root), root, sql)


def test_segmentation_runs_where_workers_cannot_import_the_package(data_root, tmp_path):
    import os
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        from batchlens.plans import words
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(tmp_path / "ckpt")!r}).getOrCreate())
        print("WORDS", words.chinese_word_count(spark, {data_root + "/sf0.001"!r}).count())
        print("HEAVY", words.word_heavy_hitters_approx(spark, {data_root + "/sf0.001"!r}).count())
        spark.stop()
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "WORDS" in done.stdout and "HEAVY" in done.stdout


def splits(text: str, words: frozenset[str]):
    """All ways to cut a text into dictionary words and single characters."""
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if n == 1 or text[:n] in words:
            for rest in splits(text[n:], words):
                yield [text[:n], *rest]


def test_packed_segmentation_of_random_texts():
    """Longest matching equals the plain scan, and the best split is the best of all."""
    rng = random.Random(6)
    for _ in range(300):
        words = frozenset("".join(rng.choices("天地人", k=rng.randint(1, 4))) for _ in range(rng.randint(0, 9)))
        lexicon = Lexicon(words, frozenset(rng.sample(sorted(words), len(words) // 4)) | {"地"}, max(map(len, words), default=1))
        lines = ["".join(rng.choices("天地人天地人，a ", k=rng.randint(0, 12))) for _ in range(5)] + [None, ""]
        packed = PackedWords(words)
        assert segment_lines(lines, packed, lexicon.stops) == [segment(line, lexicon) for line in lines]
        text = "".join(rng.choices("天地人", k=rng.randint(1, 9)))
        order = lambda split: (sum(len(w) == 1 for w in split), len(split), [-len(w) for w in reversed(split)])
        assert segment_lines([text], packed, frozenset(), best_split) == [min(splits(text, words), key=order)]


def test_best_split_of_overlapping_words(spark, odd, out_dir):
    """Made-up and well-known ambiguous sentences."""
    words = "研究 研究生 生命 起源 结婚 和尚 尚未 结合 合成 分子 成分 大学 大学生 生活 学生 乒乓球 球拍 拍卖 卖完".split()
    cut = lambda text: segment_lines([text], PackedWords(words), frozenset(), best_split)[0]
    assert cut("研究生命起源") == ["研究", "生命", "起源"]
    assert cut("结婚和尚未结婚") == ["结婚", "和", "尚未", "结婚"]
    assert cut("大学生活") == ["大学", "生活"]
    assert cut("乒乓球拍卖完") == ["乒乓球", "拍", "卖完"]
    Wd.write_best_split_word_count(spark, odd, f"{out_dir}/counts")
    counts = spark.read.csv(f"{out_dir}/counts", sep="\t", schema="word string, n long", quote="")
    assert counts.agg(F.sum("n")).first()[0] == Wd.segment_text_best_split(spark, odd).count()


def test_dictionary_of_a_million_words():
    words = [chr(0x4E00 + i % 997) + chr(0x4E00 + i // 997 % 991) + chr(0x4E00 + i // 988027) for i in range(1_000_000)]
    packed = PackedWords(words)
    assert packed.first.nbytes + packed.second.nbytes == 16_000_000
    assert segment_lines([words[5] + words[999_999] + "山"], packed, frozenset()) == [[words[5], words[999_999], "山"]]


def test_memory_of_segmenting_does_not_grow_with_the_lines():
    """Made-up lines of one stop word, so that nothing but working memory is left to measure."""
    packed, lines = PackedWords(["研究"]), ["的" * 100] * 4000
    tracemalloc.start()
    try:
        assert segment_lines(lines, packed, frozenset("的")) == [[]] * 4000
        assert tracemalloc.get_traced_memory()[1] < 12e6
    finally:
        tracemalloc.stop()
