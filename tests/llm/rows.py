"""Small documents for the tests, all made up, with the odd cases every operator must bear."""

from __future__ import annotations

import random

WORDS = "river stone light under window garden never always paper morning letter quiet north table candle bridge".split()


def text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


ODD = [None, "", "  \n\t ", "one", "Two Words", "!?! 123", text(1, 40), text(1, 40), "é ß 中文 😀", "x" * 5000, text(2, 6000)]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, score double, features string, row int, `a.b` int"


def documents(spark, texts):
    """Rows with extra columns whose names operators might use themselves, a null id and a repeated row."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "en", 7, 0.5, "f", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:], (None, "no id here at all", "s1", None, None, None, None, None, None)], SCHEMA)
