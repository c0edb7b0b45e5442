"""Stages of the corpus pipeline on small documents."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from batchlens.llm.token_counts import read_definition
from rows import text

SCHEMA = "doc_id long, text string, source string"


def test_copies_with_one_passage_replaced_are_near_duplicates(spark):
    """With 40 of 500 words replaced, 0.84 of the shingles are shared, whether of three words or of five."""
    words = [f"w{i}" for i in range(500)]
    copy = [*words[:200], *(f"new{i}" for i in range(40)), *words[240:]]
    docs = spark.createDataFrame([(1, " ".join(words), "a"), (2, " ".join(copy), "a"), (3, text(3, 500), "a")], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_different_texts_with_one_id_stay(spark):
    one, two, three = (text(i, 60) for i in (1, 2, 3))
    rows = [(7, one, "a"), (7, two, "b"), (7, two, "b"), (9, two, "a"), (4, three, "a"), (None, three, "a"), (None, text(4, 60), "a")]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in spark.createDataFrame([rows[i] for i in (0, 1, 4, 6)], SCHEMA).collect())


def test_packed_pieces_hold_the_texts(spark):
    texts = {i: text(i, 900 * i) for i in (1, 2, 3)}
    rows = corpus_pipeline.packed(spark, spark.createDataFrame([(i, t, "a") for i, t in texts.items()], SCHEMA), "").collect()
    tokenizer = Tokenizer.from_str(read_definition())
    own = {i: [x for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start) for x in r.ids] for i in texts}
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in own.items()} == texts
