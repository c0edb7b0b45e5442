"""Token counts of whole documents without keeping token ids.

Each task splits its texts into pre-tokens, counts the pieces of every distinct
pre-token once, joins those counts to the documents' pre-token frequencies and
sums them.  Nothing is shuffled, and a worker remembers a bounded number of
pre-tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.arrow_text import plain_text
from batchlens.llm.pretokens import worker_codec
from batchlens.sources.tables import read_table


def read_definition(path: str | None = None) -> str:
    """The tokenizer's JSON definition; by default that of byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``doc_id, text``.

    The counts are those of the tokenizer without special tokens around the text; a special token's
    string inside a text counts as that token.  Null and empty texts have no bytes and no tokens.  Null
    and repeated doc_ids are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared.value)
        for batch in batches:
            n_bytes = np.diff(np.frombuffer(plain_text(batch.column("text")).buffers()[1], np.int64, batch.num_rows + 1)) if batch.num_rows else []
            totals = [np.zeros(0, np.int64)]
            for codes, first, ids in codec.slices(batch.column("text")):
                pieces = np.array([len(x) // 4 for x in ids], np.int64)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                pair, frequency = np.unique(row * max(1, len(pieces)) + codes, return_counts=True)
                sums = np.bincount(pair // max(1, len(pieces)), frequency * pieces[pair % max(1, len(pieces))], len(first) - 1)
                totals.append(sums.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(np.concatenate(totals))], ["doc_id", "n_bytes", "n_tokens"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = token_counts(read_table(spark, root, "documents"), read_definition())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
