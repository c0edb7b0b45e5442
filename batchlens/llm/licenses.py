"""Licence notices in documents: MinHash retrieval over text windows, then exact containment.

A notice is looked for in overlapping windows about as long as itself.  Window
and notice are compared by several MinHash values of their five-word shingles
(a notice with fewer words is one shingle of its own length); one equal value makes the notice a candidate, and enough values are used that a
window holding CONTAINED of a notice agrees in one of them with a chance of at
least FOUND.  A candidate counts if the window truly holds that share of the
notice's shingles.  Windows without any shingle of any notice can't agree in a
value, so they are left out before the values are worked out.

Words are runs of letters and digits, so neither punctuation nor the comment
signs before the lines of a file header matter.

Everything runs as Spark SQL expressions, without Python workers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.fingerprints import SHINGLE_WORDS, shingle_hashes
from batchlens.sources.tables import read_table

CONTAINED = 0.8
FOUND = 0.99
#: Windows of 8, 16, 32 ... words; each starts a quarter of its length after the one before.
SMALLEST_WINDOW = 8

#: Public licence notices and texts, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
)


def window_for(words: int) -> int:
    """The shortest window that, at some start, holds a notice of so many words."""
    window = SMALLEST_WINDOW
    while words > window - window // 4 + 1:
        window *= 2
    return window


def values_needed(shingles: int, window: int, length: int = SHINGLE_WORDS) -> int:
    """MinHash values after which a window with CONTAINED of the notice has agreed once with chance FOUND; shingles have length words."""
    held = CONTAINED * shingles
    alike = held / (window - length + 1 + shingles - held)
    return math.ceil(math.log(1 - FOUND) / math.log1p(-min(alike, 0.999)))


def only_words(text: Column) -> Column:
    """The text's runs of letters and digits, with spaces between them."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``doc_id, license, containment, first_word`` for every notice found in ``doc_id, text``.

    containment is the largest share of a notice's shingles in one window (CONTAINED to 1), first_word
    where the first such window starts, counted in runs of letters and digits from 0.  A document with several licences has several
    rows; null, empty and clean texts have none.  Notices need a word or more.  Rows that share a
    doc_id count as one document; a null doc_id is one too.  Other columns are ignored.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(n, name, text) for n, (name, text) in enumerate(notices)], "notice int, license string, body string")
    listed = listed.withColumn("body", F.trim(only_words(F.col("body")))).withColumn("words", F.size(F.split("body", " ")))
    listed = listed.withColumn("length", F.least("words", F.lit(SHINGLE_WORDS)))
    wanted = F.coalesce(*(F.when(F.col("length") == n, shingle_hashes(F.col("body"), n)) for n in range(1, SHINGLE_WORDS + 1)))
    hashed = listed.select("notice", "license", "words", "length", F.array_distinct(wanted).alias("wanted")).collect()
    classes: dict[tuple[int, int], int] = {}
    for r in hashed:
        kind = window_for(r["words"]), r["length"]
        classes[kind] = max(classes.get(kind, 0), values_needed(len(r["wanted"]), *kind))
    kinds = sorted(classes)
    lengths = sorted({length for _, length in kinds})
    known = F.array(*(F.lit(h) for h in sorted({h for r in hashed for h in r["wanted"]})))

    def minima(hashes, kind: int):
        return F.transform(F.sequence(F.lit(1), F.lit(classes[kinds[kind]])), lambda i: F.xxhash64(F.lit(kind), i, F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, i)))))

    table = spark.createDataFrame([(kinds.index((window_for(r["words"]), r["length"])), r["notice"], r["license"], r["wanted"]) for r in hashed], "kind int, notice int, license string, wanted array<long>")
    each = [table.where(F.col("kind") == k).withColumn("value", F.explode(minima(F.col("wanted"), k))).drop("kind") for k in range(len(kinds))]
    values = each[0]
    for more in each[1:]:
        values = values.union(more)

    texts = docs.select("doc_id", only_words(F.col("text").cast("string")).alias("text"))
    texts = texts.select("doc_id", F.array(*(shingle_hashes(F.col("text"), n) for n in lengths)).alias("hashes"))
    texts = texts.where(F.size(F.array_intersect(F.flatten("hashes"), known)) > 0)
    windows = F.flatten(F.array(*(_windows(F.col("hashes")[lengths.index(n)], k, w, n) for k, (w, n) in enumerate(kinds))))
    cut = texts.select("doc_id", F.explode(windows).alias("at")).select("doc_id", "at.*").where(F.size(F.array_intersect("held", known)) > 0)
    own = F.lit(None)
    for k in range(len(kinds)):
        own = F.when(F.col("kind") == k, minima(F.col("held"), k)).otherwise(own)
    candidates = cut.withColumn("value", F.explode(own)).join(F.broadcast(values), "value")
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    return (
        candidates.withColumn("containment", share).where(F.col("containment") >= CONTAINED)
        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first").cast("long").alias("first_word"))
    )


def _windows(hashes: Column, kind: int, words: int, length: int) -> Column:
    """``kind, first, held`` for each window of so many words, given the hashes of all shingles of length words."""
    cut = lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("first"), F.slice(hashes, i + 1, F.lit(words - length + 1)).alias("held"))
    return F.transform(F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(words // 4)), cut)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, root, "documents"))
