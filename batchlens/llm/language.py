"""Language identification by prediction by partial matching over bytes.

For each language, a tree of byte contexts of up to three bytes holds how often
each byte followed.  A byte's code length under a language is that of its count
in the longest context; where the context never saw the byte, the model pays
for an escape and moves to the next shorter one, and a byte never seen at all
costs eight bits.  The counts are frozen after training, so the code length of
a byte depends on the last four bytes alone, and whole texts are scored with a
few table look-ups per byte.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from batchlens.llm.arrow_text import give_back_memory, lowered, text_slices
from batchlens.sources.tables import read_table

#: Bytes of context plus the byte that follows.
DEPTH = 4
#: Text scored at once; every byte takes part in several tables.
SCORED_BYTES = 1 << 19
#: Training documents for each language; their whole texts are used.
TRAINING_DOCUMENTS = 400
UNDETERMINED = "und"


@dataclass
class ContextTrees:
    """All languages' trees in one: nodes are byte strings, followed backwards from their last byte."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0: a byte not seen, or the end of a text
    children: np.ndarray  # node, symbol -> node of the string that is one byte longer to the left, or 0
    bits: np.ndarray  # node, language -> code length of its last byte after the others
    escapes: np.ndarray  # node, language -> escapes paid from this context down to the empty one

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text under each language."""
        rows = len(offsets) - 1
        at = np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(offsets)) + DEPTH
        text = np.zeros(len(data) + rows + DEPTH, np.int64)
        text[at] = self.symbols[data]
        width = self.children.shape[1]
        flat = self.children.ravel()
        steps, depth = [np.zeros(len(text), np.int32)], np.zeros(len(text), np.int8)
        for k in range(DEPTH):
            shifted = np.zeros(len(text), np.int64)
            shifted[k:] = text[: len(text) - k]
            parent = steps[-1]
            node = flat[parent.astype(np.int64) * width + shifted]
            if k:
                node[depth < k] = 0
            depth += node > 0
            steps.append(node)
        nodes = np.stack(steps)
        deepest = nodes[depth, np.arange(len(text))]
        cost = self.bits[deepest[at]]
        short = np.flatnonzero(depth[at] < DEPTH)  # longer contexts never saw this byte
        place = at[short] - 1
        longest = np.minimum(depth[place], DEPTH - 1)
        used = np.maximum(depth[at[short]].astype(np.int64) - 1, 0)
        cost[short] += self.escapes[nodes[longest, place]] - self.escapes[nodes[np.minimum(used, longest), place]]
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(cost, 0, dtype=np.float64)])
        return total[offsets[1:]] - total[offsets[:-1]]


def build_trees(counts: dict[str, dict[bytes, int]]) -> ContextTrees:
    """Trees from each language's counts of byte strings of 1 to DEPTH bytes."""
    languages = sorted(counts)
    grams = sorted({g for c in counts.values() for g in c}, key=lambda g: (len(g), g))
    number = {b"": 0} | {g: i + 1 for i, g in enumerate(grams)}
    used = sorted({g[0] for g in grams if len(g) == 1})
    symbols = np.zeros(256, np.int64)
    symbols[used] = np.arange(1, len(used) + 1)
    inner = 1 + sum(len(g) < DEPTH for g in grams)
    children = np.zeros((inner, len(used) + 1), np.int32)
    bits, escapes = np.zeros((len(number), len(languages)), np.float32), np.zeros((len(number), len(languages)), np.float32)
    for g in grams:
        children[number[g[1:]], symbols[g[0]]] = number[g]
    for l, language in enumerate(languages):
        own = counts[language]
        seen: dict[bytes, list[int]] = {}
        for g, n in own.items():
            total = seen.setdefault(g[:-1], [0, 0])
            total[0] += n
            total[1] += 1
        pay = {c: float(np.log2((n + kinds) / kinds)) for c, (n, kinds) in seen.items()}
        bits[0, l] = 8 + pay.get(b"", 0.0)
        for g in grams:
            i = number[g]
            escapes[i, l] = escapes[number[g[1:]], l] + pay.get(g, 0.0) if len(g) < DEPTH else 0.0
            if g in own:
                n, kinds = seen[g[:-1]]
                bits[i, l] = np.log2((n + kinds) / own[g])
            else:
                bits[i, l] = bits[number[g[1:]], l] + (pay.get(g[:-1], 0.0) if len(g) > 1 else 0.0)
    return ContextTrees(languages, symbols, children, bits, escapes)


def train_trees(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Context trees from ``doc_id, text, lang``, from at most ``per_language`` documents of each language.

    Rows with a null text or lang are left out.  The documents are those whose ids hash lowest.
    """
    known = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    sample = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("lang", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in sorted(set(langs)):
                for _, data, offsets in text_slices(batch.column("text").filter(pa.array(langs == lang))):
                    data = lowered(data)
                    into = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
                    code = np.zeros(len(data), np.int64)
                    for k in range(DEPTH):
                        code[k:] |= data[: len(data) - k].astype(np.int64) << (8 * k)
                        gram, n = np.unique(code[into >= k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(gram), pa.string()), pa.array([k + 1] * len(gram), pa.int32()), pa.array(gram), pa.array(n)],
                            ["lang", "size", "gram", "n"],
                        )

    counted = sample.mapInArrow(run, "lang string, size int, gram long, n long").groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    counts: dict[str, dict[bytes, int]] = {}
    for lang, size, gram, n in counted.toPandas().itertuples(index=False):  # bounded by the training documents
        counts.setdefault(lang, {})[int(gram).to_bytes(size, "big")] = int(n)
    return build_trees(counts)


def identify_languages(docs: DataFrame, trees: ContextTrees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``lang_pred, score, bits_per_byte`` for every row with a ``text``.

    score is the winner's share if every language is as likely at first (0 to 1).  Null texts, texts
    without any letter, and all texts if no language was learned, get ``und`` and score 0.  Ties go to
    the language that sorts first.  Null and repeated doc_ids are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(trees))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        model = ContextTrees(**shared.value)
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best, share, rate = [], [np.zeros(0)], [np.zeros(0)]
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column("text"), SCORED_BYTES):
                here = letters[row : row + len(offsets) - 1] & bool(model.languages)
                if model.languages:
                    bits = model.code_lengths(lowered(data), offsets)
                    least = bits.min(1)
                    winner = bits.argmin(1)
                    share.append(np.where(here, 1 / np.exp2(least[:, None] - bits).sum(1), 0.0))
                else:
                    least, winner = np.zeros(len(here)), np.zeros(len(here), np.int64)
                    share.append(np.zeros(len(here)))
                best.extend(names[np.where(here, winner, -1)])
                rate.append(least / np.maximum(np.diff(offsets), 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array(best, pa.string()), pa.array(np.concatenate(share)), pa.array(np.concatenate(rate))],
                [*keep, "lang_pred", "score", "bits_per_byte"],
            )

    text = F.col("text").cast("string")
    texts = docs.select(*(c for c in keep if c != "text"), text.alias("text"), F.coalesce(text.rlike("\\p{L}"), F.lit(False)).alias("letters"))
    found = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())]
    return texts.mapInArrow(run, StructType([*(f for f in texts.schema if f.name in keep), *found]))


def held_out(parts: int, part: int) -> F.Column:
    """Whether a document belongs to the part kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    trees = train_trees(docs.where(~held_out(4, 2)))
    found = identify_languages(docs, trees)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")
