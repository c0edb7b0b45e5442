"""Word counts over unspaced Chinese and mixed prose.

Input ``prose_lines(seq, src, line)`` and the segmentation dictionary
``lexicon(word, kind)``.  See :mod:`batchlens.functions.segment` for the rules.
Counts are partial hash aggregates before the shuffle, so a frequent word
costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.segment import best_split, load_lexicon, segment_words, split_without_lexicon
from batchlens.operators.approx import frequent_items
from batchlens.operators.relational import count_by_key, top_k
from batchlens.sources.tables import read_table
from batchlens.sources.text import write_delimited


def segmented(spark: SparkSession, lines: DataFrame, lexicon: DataFrame | None) -> DataFrame:
    """Lines with ``words: array<string>``; ``lexicon=None`` splits every Han character."""
    if lexicon is None:
        words = split_without_lexicon(F.col("line"))
    else:
        words = segment_words(spark, F.col("line"), load_lexicon(lexicon))
    return lines.withColumn("words", words)


def exploded(df: DataFrame, outer: bool = False) -> DataFrame:
    """One row per word with its 0-based ``pos`` in the line; ``outer`` keeps word-less lines once."""
    explode = F.posexplode_outer if outer else F.posexplode
    return df.select("*", explode("words").alias("pos", "word")).drop("words")


def corpus_words(spark: SparkSession, root: str, with_lexicon: bool = True) -> DataFrame:
    lines = read_table(spark, root, "prose_lines")
    lexicon = read_table(spark, root, "lexicon") if with_lexicon else None
    return exploded(segmented(spark, lines, lexicon))


def count_words(words: DataFrame) -> DataFrame:
    return count_by_key(words, "word")


def chinese_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every segmented word over all prose lines."""
    return count_words(corpus_words(spark, root))


def write_chinese_word_count(spark: SparkSession, root: str, out: str, mode: str = "error") -> None:
    """Write ``word<TAB>n`` lines in word order."""
    write_delimited(chinese_word_count(spark, root), out, ["word", "n"], "word", mode=mode)


def segment_text(spark: SparkSession, root: str) -> DataFrame:
    """Each line's words with their 0-based positions."""
    return corpus_words(spark, root).select("seq", "pos", "word")


def segment_text_best_split(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`segment_text`, but where lexicon words overlap, all splits of the text are weighed."""
    lines, lexicon = read_table(spark, root, "prose_lines"), read_table(spark, root, "lexicon")
    words = segment_words(spark, F.col("line"), load_lexicon(lexicon), best_split)
    return exploded(lines.withColumn("words", words)).select("seq", "pos", "word")


def write_best_split_word_count(spark: SparkSession, root: str, out: str, mode: str = "error") -> None:
    """Write ``word<TAB>n`` lines in word order, from the best split of each line."""
    write_delimited(count_words(segment_text_best_split(spark, root)), out, ["word", "n"], "word", mode=mode)


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word per source file."""
    return count_by_key(corpus_words(spark, root), ["src", "word"])


def word_top_k(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent words (ties by word), ranked 1..k."""
    ranked = top_k(chinese_word_count(spark, root), [F.desc("n"), F.asc("word")], k)
    return ranked.select("rank", "word", "n")


def word_count_without_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Word counts with every Han character as its own word and no stop words."""
    return count_words(corpus_words(spark, root, with_lexicon=False))


def distinct_words_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++) and the exact number of lines read.

    One pass: word-less lines survive the outer explode once, with a NULL word
    that the sketch ignores, so lines are counted on the same rows.
    """
    lines = read_table(spark, root, "prose_lines")
    rows = exploded(segmented(spark, lines, read_table(spark, root, "lexicon")), outer=True)
    return rows.agg(
        F.approx_count_distinct("word", rsd).alias("words"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
    )


def word_heavy_hitters_approx(
    spark: SparkSession, root: str, phi: float = 0.001, eps: float = 0.0001
) -> DataFrame:
    """Words making up at least ``phi`` of all occurrences, with counts within ``eps`` of the total."""
    found = frequent_items(corpus_words(spark, root), "word", phi, eps)
    return found.select(F.col("item").alias("word"), "n_est")


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

WORD_COUNT_WITHOUT_LEXICON_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(line), '(\p{Han}|[\p{Latin}0-9]+)', 1)) AS word FROM prose_lines)
GROUP BY word
"""

# Greedy longest-match segmentation as a recursive query: Han runs are consumed word by
# word, trying dictionary entries of 5, 4, 3 and 2 characters (the dictionary's lengths)
# before a single character; Latin and digit runs are words as they are.
SEGMENTED_WORDS_SQL = r"""
WITH RECURSIVE
lex AS (SELECT DISTINCT word FROM lexicon WHERE kind = 'word'),
stops AS (SELECT DISTINCT word FROM lexicon WHERE kind = 'stop'),
runs AS (
  SELECT seq, src,
         unnest(regexp_extract_all(lower(line), '\p{Han}+|[\p{Latin}0-9]+')) AS run,
         generate_subscripts(regexp_extract_all(lower(line), '\p{Han}+|[\p{Latin}0-9]+'), 1) AS idx
  FROM prose_lines
),
han AS (
  SELECT seq, src, idx, 0 AS k, CAST(NULL AS VARCHAR) AS word, run AS rest
  FROM runs WHERE regexp_full_match(run, '\p{Han}+')
  UNION ALL
  SELECT h.seq, h.src, h.idx, h.k + 1,
         coalesce(l5.word, l4.word, l3.word, l2.word, substr(h.rest, 1, 1)) AS word,
         substr(h.rest, length(coalesce(l5.word, l4.word, l3.word, l2.word, substr(h.rest, 1, 1))) + 1) AS rest
  FROM han h
  LEFT JOIN lex l5 ON l5.word = substr(h.rest, 1, 5) AND length(h.rest) >= 5
  LEFT JOIN lex l4 ON l4.word = substr(h.rest, 1, 4) AND length(h.rest) >= 4
  LEFT JOIN lex l3 ON l3.word = substr(h.rest, 1, 3) AND length(h.rest) >= 3
  LEFT JOIN lex l2 ON l2.word = substr(h.rest, 1, 2) AND length(h.rest) >= 2
  WHERE length(h.rest) > 0
),
words AS (
  SELECT seq, src, idx, k, word FROM han WHERE k > 0
  UNION ALL
  SELECT seq, src, idx, 1 AS k, run AS word FROM runs WHERE NOT regexp_full_match(run, '\p{Han}+')
),
kept AS (
  SELECT seq, src, idx, k, word FROM words WHERE word NOT IN (SELECT word FROM stops)
),
segmented AS (
  SELECT seq, src, CAST(row_number() OVER (PARTITION BY seq ORDER BY idx, k) - 1 AS INTEGER) AS pos, word FROM kept
)
"""

CHINESE_WORD_COUNT_SQL = SEGMENTED_WORDS_SQL + "SELECT word, count(*) AS n FROM segmented GROUP BY word"

SEGMENT_TEXT_SQL = SEGMENTED_WORDS_SQL + "SELECT seq, pos, word FROM segmented"

WORD_COUNT_BY_FILE_SQL = SEGMENTED_WORDS_SQL + "SELECT src, word, count(*) AS n FROM segmented GROUP BY src, word"

WORD_TOP_K_SQL = SEGMENTED_WORDS_SQL + """
, counts AS (SELECT word, count(*) AS n FROM segmented GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM counts QUALIFY rank <= 1000
"""
