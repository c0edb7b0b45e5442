"""From raw documents to packed training sequences.

Toxic documents and those without a language go, one document of each group of
near duplicates stays, sources are mixed to their weights, and the result is
tokenized and packed.  Each stage's documents are stored on shared storage
before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.language import UNDETERMINED, identify_languages, train_trees
from batchlens.llm.mixing import mix_sources
from batchlens.llm.packing import pack_documents
from batchlens.llm.shingle_join import similar_text_components
from batchlens.llm.token_counts import read_definition
from batchlens.llm.toxicity import fit_toxicity
from batchlens.session import scratch_path
from batchlens.sources.tables import read_table


def _with_rest(docs: DataFrame) -> DataFrame:
    """The columns that operators read, beside all columns but the text as one column, whatever their names."""
    return docs.select("doc_id", "text", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs again, from ``text`` and ``rest``."""
    return rows.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model learned from the labelled ones."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _restored(model.score(_with_rest(docs), ("rest", "text")).where("score < 0.5"), docs)


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and those without letters."""
    found = identify_languages(_with_rest(docs), train_trees(docs), ("rest", "text"))
    return _restored(found.where(F.col("lang_pred") != UNDETERMINED), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Near duplicates share at least four fifths of their five-word shingles.  Rows are told apart by all they
    hold, so different texts stay even if they share an id or have none; of rows that are equal in all columns
    one stays.  Texts stay where they are: only hashes of rows move, and the rows that repeat.
    """
    rest = F.to_json("rest")
    rows = _with_rest(docs).withColumns({"row": F.xxhash64("text", rest), "second_hash": F.xxhash64(rest, "text")})
    texts = rows.select(F.col("row").alias("doc_id"), "text")
    groups = similar_text_components(texts, percent=80, length=5).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    sizes = rows.groupBy("row").agg(F.min(order).alias("order"), F.count(F.lit(1)).alias("n"))
    members = sizes.join(groups.distinct(), "row")
    first = members.groupBy("group").agg(F.min("order")["row"].alias("first"))
    path = scratch_path(spark, "repeated-rows")
    members.join(first, "group").select("row", (F.col("row") == F.col("first")).alias("stays"), "n").where("n > 1 or not stays").write.parquet(path)
    marked = spark.read.parquet(path)  # stored, so that Spark knows its size and moves it to the texts where it is small
    single = rows.join(marked.select("row"), "row", "left_anti")
    repeated = rows.join(marked.where("stays").select("row"), "row", "left_semi").dropDuplicates(["row", "second_hash"])
    return _restored(single.unionByName(repeated), docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share; a document counts if half of it is taken."""
    taken = mix_sources(_with_rest(docs), keep=("rest", "text")).where("size > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return _restored(taken.withColumn("nth", F.explode(F.array_repeat(F.lit(1), times))), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024; each piece has its token ids."""
    return pack_documents(docs, read_definition())


STAGES = [
    ("toxicity", without_toxic),
    ("language identification", with_language),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
