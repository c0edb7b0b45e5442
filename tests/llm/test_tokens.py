"""Token counts and packing against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchlens.llm import packing
from batchlens.llm.packing import pack_documents, packing_patterns, without_ids
from batchlens.llm.pretokens import PretokenCodec
from batchlens.llm.token_counts import read_definition, token_counts
from rows import ODD, documents

SIGNS = ["a", "b", "s", "t", "re", "ll", "'", "'", " ", " ", "\n", "1", "23", "!", "é", "中", " ", "　", "😀", "<|endoftext|>", "<|endof", "́", "Ⅷ"]


@pytest.fixture(scope="module")
def definition():
    return read_definition()


def test_codec_equals_tokenizer_on_random_texts(definition):
    rng = random.Random(5)
    texts = [None, "", "'s", "''s", " 's", "<|endoftext|>", *("".join(rng.choices(SIGNS, k=rng.randint(0, 12))) for _ in range(5000))]
    codec, got = PretokenCodec(definition), []
    for codes, first, ids in codec.slices(pa.array(texts)):
        got += [[int(x) for c in codes[a:b] for x in np.frombuffer(ids[c], "<u4")] for a, b in zip(first, first[1:])]
    assert got == [e.ids for e in codec.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_words_behind_spaces_reach_the_tokenizer_together(definition):
    """A thousand different words take a few texts, and each word still has its own ids."""
    codec, given = PretokenCodec(definition), []
    tokenizer = codec.tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    codec.tokenizer = Counted()
    words = [f" {a}{b}{c}" for a in "aéx中!" for b in ("ing", "q", "ß", "''", "<|endof") for c in map(chr, range(97, 123))] + ["  ", " \n", " ", "a", " \u3000"]
    got = codec.encode(pa.array([w.encode() for w in words]))
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert len(given) < 20


def test_counts_on_odd_rows(spark, definition):
    docs = documents(spark, ODD)
    tokenizer = Tokenizer.from_str(definition)
    want = sorted((r.doc_id or -1, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in token_counts(docs, definition).collect()) == want
    assert token_counts(docs.limit(0), definition).count() == 0


def test_packs_hold_every_token_once(spark, definition):
    docs = documents(spark, ODD)
    tokenizer = Tokenizer.from_str(definition)
    rows = pack_documents(docs, definition, size=64, end_id=9).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    own = {i: [x for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start) for x in r.ids] for i in range(len(ODD) - 1)}
    assert own == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 9] for i, t in enumerate(ODD[:-1])}
    assert sum(r.length for r in rows) == sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert pack_documents(docs.limit(0), definition).count() == 0


def test_few_texts_reach_a_worker_at_once(spark, definition, monkeypatch):
    """Batches of texts lie outside Spark's own memory; the session's setting is as before afterwards."""

    def batch_sizes(docs, *_):
        def run(batches):
            for b in batches:
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([0]), "start": pa.array([0]), "length": pa.array([b.num_rows]), "ids_crc32": pa.array([0])})

        return docs.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long")

    monkeypatch.setattr(packing, "token_pieces", batch_sizes)
    before = spark.conf.get(packing.ARROW_BATCH)
    lengths = [r.length for r in packing.pack_documents(spark.range(0, 5000, 1, 1), definition, size=20_000).collect()]
    assert sum(lengths) == 5000 and max(lengths) <= 2000
    assert spark.conf.get(packing.ARROW_BATCH) == before


def test_long_texts_reach_a_worker_few_at_a_time(spark, definition, monkeypatch):
    """A batch is bounded by its bytes too, whatever the length of its texts."""

    def batch_bytes(docs, *_):
        def run(batches):
            for b in batches:
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([b.num_rows]), "start": pa.array([0]), "length": pa.array([b.nbytes]), "ids_crc32": pa.array([0])})

        return docs.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long")

    monkeypatch.setattr(packing, "token_pieces", batch_bytes)
    before = spark.conf.get(packing.ARROW_BYTES)
    docs = spark.range(0, 300, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 20_000).alias("text"))
    found = packing.pack_documents(docs, definition, size=10_000_000).collect()
    assert sum(r.doc_id for r in found) == 300 and max(r.length for r in found) < 600_000
    assert spark.conf.get(packing.ARROW_BYTES) == before


def test_checksums_come_from_the_packed_ids(spark, definition):
    packed = pack_documents(documents(spark, ODD), definition, size=64)
    columns = [c for c in packed.columns if c != "ids"]
    assert sorted(map(str, without_ids(packed).collect())) == sorted(map(str, packed.select(columns).collect()))
    other = without_ids(packed.withColumn("ids", F.array(F.lit(7), F.lit(8)))).select("length", "ids_crc32").distinct().collect()
    assert [tuple(r) for r in other] == [(2, zlib.crc32(np.array([7, 8], "<u4")))]


def test_patterns_place_the_whole_histogram():
    rng = random.Random(2)
    for _ in range(50):
        histogram = {rng.randint(1, 100): rng.randint(1, 1000) for _ in range(rng.randint(1, 30))}
        placed = {}
        for packs, pattern in packing_patterns(histogram, 100):
            assert sum(pattern) <= 100
            for n in pattern:
                placed[n] = placed.get(n, 0) + packs
        assert placed == histogram
