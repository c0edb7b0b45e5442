"""Document fingerprints: bottom-k sketches of word-shingle hashes, as column expressions.

A sketch is the sorted array of the K smallest distinct hashes of a text's
five-word shingles.  The sketch of a union is the K smallest values of both
sketches, so parts of a text or a corpus can be sketched apart and merged.
Everything here is a Spark SQL expression and runs without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.sources.tables import read_table

K = 256
SHINGLE_WORDS = 5
#: Hashes are cut to this many bits, so that they take 12 hexadecimal digits.
HASH_BITS = 48


def bound(value: Column, body) -> Column:
    """``body(value)`` with value computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all word shingles in reading order; a shorter text is one shingle, a blank or null one has none."""
    split = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def rolled(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - words), lambda i: F.xxhash64(*(w[i + k] for k in range(words))))
        return F.when(F.size(w) >= words, each).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))

    return bound(split, rolled)


def smallest(hashes: Column, k: int = K) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = K) -> Column:
    """Bottom-k sketch of a text."""
    return smallest(F.transform(shingle_hashes(text), lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS)), k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of everything that a or b was made of."""
    return smallest(F.concat(a, b), k)


def distinct_shingles(s: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(s) < k, F.size(s).cast("double")).otherwise((k - 1) * F.lit(2.0**HASH_BITS) / s[k - 1])


def _shared(a: Column, b: Column, k: int) -> Column:
    both = merged(a, b, k)
    return bound(both, lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; two texts without shingles are alike."""
    return _shared(a, b, k)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b holds too, 0 to 1."""
    total = distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), _shared(a, b, k) * total / distinct_shingles(a, k)))


def written(s: Column) -> Column:
    """The sketch as text: its hashes as six bytes each, in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(s, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")))


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text`` (nulls as empty text): the text of the next doc_id, after the last one that of the first.

    Ids are cut into ranges with about equally many documents; texts move once, to their range.  The first
    document of each range also goes to the range before it.  Rows that share an id follow each other in
    the order of their texts' hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)])).first()[0] or []
    place = F.coalesce(F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda c: c <= F.col("doc_id"))), F.lit(0)) if cuts else F.lit(0)
    rows = rows.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(place)).withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    # At most one row for each range.
    firsts = sorted(rows.groupBy("range").agg(F.min("key").alias("key")).collect(), key=lambda r: r["range"])
    before = [(firsts[i - 1]["range"], r["range"], *r["key"]) for i, r in enumerate(firsts)]
    lead = F.broadcast(spark.createDataFrame(before, "earlier int, range int, first_id long, first_hash long"))
    is_first = F.col("key.doc_id").eqNullSafe(F.col("first_id")) & (F.col("key.hash") == F.col("first_hash"))
    own = F.struct(F.col("range").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("earlier").alias("at"), F.lit(True).alias("guest"))
    spread = rows.join(lead, "range").withColumn("to", F.explode(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("at").orderBy("guest", "doc_id", "hash")
    return spread.select("to.at", "to.guest", "doc_id", "key.hash", "text").withColumn("next_text", F.lead("text").over(order))


def edited_text_resemblance(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy and of the next document.

    In the edited copy, the last quarter of the text gives way to the beginning of the next document.
    """
    rows = with_next_document(read_table(spark, root, "documents"))
    order = Window.partitionBy("at").orderBy("guest", "doc_id", "hash")
    rows = rows.withColumn("own", sketch(F.col("text"))).withColumn("following", F.lead("own").over(order)).where("not guest")
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "own", "following")
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", sketch(F.col("edited")).alias("changed"), "following")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"), written(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"), resemblance(F.col("own"), F.col("following")).alias("near_next"),
    )
