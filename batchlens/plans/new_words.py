"""Frequent Chinese strings that the lexicon lacks, with measures of how word-like they are.

A string is worth adding to the lexicon if it occurs often, if its parts meet
more often than by chance (cohesion) and if many different characters stand
before and after it.  Most different strings of a text are rare, so they are
counted where all strings with the same two first characters lie together, and
only the frequent ones are stored or moved again.  Strings with a very common
beginning would be too many for one task and are spread over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.materialize import checkpointed
from batchlens.sources.tables import read_table

MIN_COUNT = 20
MAX_LENGTH = 5
#: Han characters whose strings one task counts.  A task holds several strings for each, many times the size of the text.
CHARACTERS_TOGETHER = 50_000
#: Strings that begin with the same two characters lie together, unless they are this many or more.
BEGINNING_TOGETHER = 200_000


def han_character_counts(lines: DataFrame) -> DataFrame:
    """``word, n`` for every Han character."""
    characters = F.regexp_extract_all("line", F.lit(r"\p{IsHan}"), 0)
    return lines.select(F.explode(characters).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def common_beginnings(lines: DataFrame, least: int) -> list[str]:
    """The pairs of Han characters that stand at about ``least`` places or more, at most a thousand."""
    pairs = lines.select(F.explode(F.regexp_extract_all("line", F.lit(r"(?=(\p{IsHan}{2}))"), 1)).alias("pair"))
    found = pairs.select(F.expr("approx_top_k(pair, 1000, 10000)").alias("top")).first()["top"]
    return [r["item"] for r in found if r["count"] >= least]


def han_string_counts(lines: DataFrame, max_length: int, tasks: int) -> DataFrame:
    """``word, n, before_chars, after_chars`` for every string of 2 to ``max_length`` Han characters, overlapping places counted."""
    runs = F.regexp_replace(F.concat(F.lit(" "), "line"), r"\P{IsHan}+", " ")  # each run of Han characters behind a space
    around = F.regexp_extract_all("_runs", F.lit(rf"(?=([ \p{{IsHan}}]\p{{IsHan}}{{2,{max_length + 1}}}))"), 1)
    # Finding the strings takes less memory than counting them, so fewer tasks do it.
    places = lines.select(runs.alias("_runs")).repartition(tasks // 16 + 1).select(F.explode(around).alias("_around"))
    first_two = F.substring("_around", 2, 2)
    common = first_two.isin(common_beginnings(lines, BEGINNING_TOGETHER))
    together = _beginning_counts(places.where(~common).repartition(tasks, first_two), max_length)
    return together.unionByName(_beginning_counts(places.where(common), max_length))


def _beginning_counts(places: DataFrame, max_length: int) -> DataFrame:
    """Count the beginnings of the longest string at each place, which ``_around`` holds with one character more on both sides.

    If places lie together by the first two characters of their strings, nothing is shuffled.  The longest strings
    are counted first, so that their beginnings are made once for each different string and not once for each place.
    """
    different = places.groupBy(F.substring("_around", 2, 2).alias("_first_two"), "_around").agg(F.count(F.lit(1)).alias("_n"))
    lengths = F.sequence(F.lit(2), F.least(F.lit(max_length), F.char_length("_around") - 1))
    strings = different.select("*", F.explode(lengths).alias("_length")).withColumn("word", F.expr("substring(_around, 2, _length)"))

    # Distinct neighbours by two plain groupings: count(DISTINCT) would shuffle the strings again.
    before = F.struct(F.lit("before").alias("_side"), F.expr("left(_around, 1)").alias("_char"))
    after = F.struct(F.lit("after").alias("_side"), F.expr("substring(_around, _length + 2, 1)").alias("_char"))
    sides = strings.select("_first_two", "word", "_n", F.inline(F.array(before, after)))
    neighbours = sides.groupBy("_first_two", "word", "_side", "_char").agg(F.sum("_n").alias("_n"))
    is_before, is_han = F.col("_side") == "before", ~F.col("_char").isin("", " ")
    counts = neighbours.groupBy("_first_two", "word").agg(
        F.sum(F.when(is_before, F.col("_n"))).alias("n"),
        F.count_if(is_before & is_han).alias("before_chars"),
        F.count_if(~is_before & is_han).alias("after_chars"),
    )
    return counts.drop("_first_two")


def new_words(lines: DataFrame, lexicon: DataFrame, min_count: int = MIN_COUNT, max_length: int = MAX_LENGTH) -> DataFrame:
    """Strings of 2 to ``max_length`` Han characters outside ``lexicon`` that occur ``min_count`` times or more.

    ``cohesion`` is the smallest ratio, over all cuts in two, of the string's
    count to what its parts would give by chance; ``before_chars`` and
    ``after_chars`` count the different characters next to it.
    """
    single = checkpointed(han_character_counts(lines))
    characters = single.agg(F.sum("n")).first()[0] or 0
    strings = han_string_counts(lines, max_length, characters // CHARACTERS_TOGETHER + 1)
    frequent = checkpointed(strings.where(F.col("n") >= min_count))
    length = F.char_length("word")
    found = frequent.where(length.between(2, max_length)).join(lexicon.select("word"), "word", "left_anti")

    kept = ["word", "n", "before_chars", "after_chars"]
    cuts = found.select(*kept, F.explode(F.sequence(F.lit(1), length - 1)).alias("_cut")).select(
        *kept, F.expr("left(word, _cut)").alias("_head"), F.expr("substring(word, _cut + 1)").alias("_tail")
    )
    parts = frequent.select("word", "n").unionByName(single)
    heads = parts.select(F.col("word").alias("_head"), F.col("n").cast("double").alias("_heads"))
    tails = parts.select(F.col("word").alias("_tail"), F.col("n").cast("double").alias("_tails"))
    ratio = F.col("n").cast("double") * F.lit(float(characters)) / (F.col("_heads") * F.col("_tails"))
    cohesion = cuts.join(heads, "_head").join(tails, "_tail").groupBy(*kept).agg(F.min(ratio).alias("cohesion"))
    return cohesion.select("word", "n", "cohesion", "before_chars", "after_chars")


def new_word_candidates(spark: SparkSession, root: str, min_count: int = MIN_COUNT, max_length: int = MAX_LENGTH) -> DataFrame:
    """Frequent strings in the prose lines that the lexicon has under no kind."""
    return new_words(read_table(spark, root, "prose_lines"), read_table(spark, root, "lexicon"), min_count, max_length)


# ---- reference SQL (DuckDB), used by the tests ----------------------------------------

NEW_WORDS_SQL = r"""
WITH runs AS (SELECT unnest(regexp_extract_all(line, '\p{Han}+')) AS run FROM prose_lines),
starts AS (SELECT run, unnest(range(1, length(run) + 1)) AS i FROM runs),
places AS (SELECT run, i, unnest(range(1, least(5, length(run) - i + 1) + 1)) AS k FROM starts),
strings AS (
  SELECT substr(run, i, k) AS word, CASE WHEN i > 1 THEN substr(run, i - 1, 1) END AS before,
         CASE WHEN i + k <= length(run) THEN substr(run, i + k, 1) END AS after
  FROM places
),
counts AS (
  SELECT word, count(*) AS n, count(DISTINCT before) AS before_chars, count(DISTINCT after) AS after_chars
  FROM strings GROUP BY word
),
total AS (SELECT sum(length(run)) AS characters FROM runs),
cuts AS (
  SELECT *, unnest(range(1, length(word))) AS cut FROM counts
  WHERE n >= 20 AND length(word) >= 2 AND word NOT IN (SELECT word FROM lexicon)
)
SELECT c.word, c.n, min(c.n::DOUBLE * characters / (a.n::DOUBLE * b.n)) AS cohesion, c.before_chars, c.after_chars
FROM cuts c JOIN counts a ON a.word = left(c.word, cut) JOIN counts b ON b.word = substr(c.word, cut + 1), total
GROUP BY c.word, c.n, c.before_chars, c.after_chars
"""
