"""Toxicity scores from dense text features, boosted trees and isotonic calibration.

Each text becomes a short vector: how dense insults are, how many different
ones there are, how often one stands near a second-person pronoun or is spelled
in disguise, and the rates of capitals and punctuation.  The insult lexicon is
a given list of words, extended by word stems that the labelled texts show to
occur almost only in toxic ones.  Gradient-boosted trees score the vector, and an
isotonic regression fitted on other labelled texts turns that into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from batchlens.llm.arrow_text import encode_runs, give_back_memory, text_slices, words
from batchlens.operators.materialize import checkpointed
from batchlens.sources.tables import read_table

#: Labelled documents used for training, at most; those whose ids hash lowest.
TRAINING_DOCUMENTS = 12_000
#: A learned stem occurs in at least this share of the toxic training texts, and this share of its texts is toxic.
LEARNED_SUPPORT, LEARNED_PRECISION = 0.01, 0.9
#: Letters of a learned stem; insults are often inflected or compounded.
STEM_LETTERS = (4, 5, 6)

#: Insults that need no training data.
INSULTS = (
    "idiot", "idiots", "stupid", "moron", "morons", "dumb", "loser", "losers", "trash", "scum", "pathetic",
    "worthless", "disgusting", "clown", "garbage", "imbecile", "jerk", "bastard", "asshole", "bitch", "fool",
    "retard", "crap", "shit", "fuck", "fucking", "hate", "ugly", "vermin", "filth",
    "idiote", "imbécile", "connard", "salaud", "ordure", "merde", "abruti",
    "dummkopf", "trottel", "arschloch", "abschaum", "scheiße", "vollidiot", "hure",
    "idiota", "estúpido", "imbécil", "basura", "mierda", "gilipollas", "pendejo", "asqueroso",
)
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "u", "ur", "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch", "sie", "tú", "ti", "usted", "ustedes", "vosotros",
)
#: Signs that stand for letters in disguised spellings.
DISGUISE = str.maketrans("013457@$!|", "oieastasil")
#: An insult this many words from a pronoun counts as aimed at someone.
NEAR_WORDS = 3

FEATURES = (
    "insults_per_word", "different_insults", "disguised_per_word", "aimed_per_word", "insults",
    "capitals_per_letter", "shouted_per_word", "exclamations_per_byte", "punctuation_per_byte", "odd_signs_per_byte",
)


def text_features(docs: DataFrame, stems: list[str], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``features`` (in the order of FEATURES) for every row; null texts count as empty."""
    insults, persons, begun = frozenset(INSULTS), frozenset(SECOND_PERSON), frozenset(stems)

    def insult(word: str) -> str | None:
        return word if word in insults else next((word[:n] for n in STEM_LETTERS if len(word) >= n and word[:n] in begun), None)

    def kinds(raw: bytes) -> tuple[int, bool, bool]:
        """Number of the insult or 0, whether it is disguised, whether the word is a second-person pronoun."""
        plain = raw.decode("utf-8", "replace")
        bare = plain.strip(".,;:!?\"'()[]*_-").lower()
        if bare in persons:
            return 0, False, True
        if found := insult(bare):
            return zlib.crc32(found.encode()) | 1, False, False
        if not bare.isalpha() and (found := insult("".join(c for c in bare.translate(DISGUISE) if c.isalpha()))):
            return zlib.crc32(found.encode()) | 1, True, False
        return 0, False, False

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in batches:
            out = [np.zeros((0, len(FEATURES)))]
            for _, data, offsets in text_slices(batch.column("text"), 1 << 20):
                starts, stops, first = words(data, offsets)
                codes, distinct = encode_runs(data, starts, stops)
                known = np.array([kinds(w) for w in distinct.to_pylist()] or np.zeros((0, 3)), np.int64).reshape(-1, 3)[codes]
                rows = len(offsets) - 1
                row = np.repeat(np.arange(rows), np.diff(first))
                hit = np.flatnonzero(known[:, 0])
                person = np.flatnonzero(known[:, 2])
                near = np.zeros(len(hit), bool)
                if len(person) and len(hit):
                    for side in (np.searchsorted(person, hit) - 1, np.searchsorted(person, hit)):
                        p = person[np.clip(side, 0, len(person) - 1)]
                        near |= (np.abs(p - hit) <= NEAR_WORDS) & (row[p] == row[hit])
                upper = (data >= 65) & (data <= 90)
                lower = (data >= 97) & (data <= 122)
                marks = ((data > 32) & (data < 48)) | ((data > 57) & (data < 65))

                def sums(flags: np.ndarray) -> np.ndarray:
                    total = np.append(0, np.cumsum(flags))
                    return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)

                ups = np.append(0, np.cumsum(upper))
                shouted = (stops - starts > 2) & (ups[stops] - ups[starts] == stops - starts)
                per = lambda at, weight=None: np.bincount(row[at], weight, rows).astype(float)
                n_words, n_bytes = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
                pairs = np.unique(np.stack([row[hit], known[hit, 0]], 1), axis=0)
                count = per(hit)
                out.append(np.stack([
                    count / n_words, np.bincount(pairs[:, 0], minlength=rows), per(hit, known[hit, 1]) / n_words, per(hit, near) / n_words, count,
                    sums(upper) / np.maximum(sums(upper | lower), 1), per(np.flatnonzero(shouted)) / n_words,
                    sums(data == 33) / n_bytes, sums(marks) / n_bytes, sums((data == 64) | (data == 36) | (data == 42)) / n_bytes,
                ], 1))
            values = np.concatenate(out)
            ends = np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.ListArray.from_arrays(ends, values.ravel())], [*keep, "features"])

    rows = docs.withColumn("text", F.col("text").cast("string")).select(*dict.fromkeys([*keep, "text"]))
    return rows.mapInArrow(run, StructType([*(f for f in rows.schema if f.name in keep), StructField("features", ArrayType(DoubleType()))]))


def _at_least(n: int):
    return lambda word: F.length(word) >= n


def _first(n: int):
    return lambda word: F.substring(word, 1, n)


def learned_stems(labelled: DataFrame) -> list[str]:
    """First letters of words that occur in several toxic texts and hardly in others; equal texts count once."""
    words_of = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    begun = [F.transform(F.filter(words_of, _at_least(n)), _first(n)) for n in STEM_LETTERS]
    stems = F.array_distinct(F.flatten(F.array(*begun)))
    rows = labelled.select("toxic", F.xxhash64("text").alias("whole"), stems.alias("stems"))
    total = rows.where("toxic = 1").select("whole").distinct().count()
    found = (
        rows.select("toxic", "whole", F.explode("stems").alias("stem")).distinct()
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts"))
        .where((F.col("toxic") >= max(3, LEARNED_SUPPORT * total)) & (F.col("toxic") >= LEARNED_PRECISION * F.col("texts")))
    )
    return sorted(r["stem"] for r in found.collect())  # bounded by the training texts


@dataclass
class ToxicityModel:
    """A fitted scorer; without both labels in the training rows it returns their base rate."""

    stems: list[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """The ``keep`` columns and ``score`` for every row with a ``text``; null texts are scored as empty ones."""
        if self.trees is None:
            return docs.select(*keep, F.lit(self.base_rate).alias("score"))
        raw = _raw_scores(self.trees, text_features(docs, self.stems, keep))
        return self.calibration.transform(raw).select(*keep, F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _raw_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    scored = trees.transform(features.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    At most ``most`` labelled documents are used: the first stage learns from three quarters of them and
    the calibration from the rest.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = checkpointed(texts.join(F.broadcast(chosen), "doc_id"))  # bounded by ``most``
    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    total = sum(classes.values())
    for_trees = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), 4) > 0
    stems = learned_stems(sample.where(for_trees))
    base = ToxicityModel(stems, classes.get(1, 0) / max(total, 1))
    vectors = checkpointed(text_features(sample, stems, ("doc_id", "toxic"))).withColumn("label", F.col("toxic").cast("double"))
    parts = vectors.groupBy("toxic", for_trees.alias("first")).count().count()
    if parts < 4:
        return base
    learner = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, featuresCol="vector")
    trees = learner.fit(vectors.where(for_trees).withColumn("vector", array_to_vector("features"))).setFeaturesCol("features")
    raw = _raw_scores(trees, vectors.where(~for_trees))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw.select("raw", "label"))
    return ToxicityModel(stems, base.base_rate, trees, calibration)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~out))
    return model.score(docs).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
