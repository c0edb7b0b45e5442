"""Language, toxicity and licences: exact code lengths, held-out accuracy, odd rows."""

from __future__ import annotations

import textwrap

import numpy as np

from batchlens.llm.language import build_trees, document_languages, identify_languages, train_trees
from batchlens.llm.licenses import NOTICES, license_notices
from batchlens.llm.toxicity import document_toxicity, fit_toxicity
from rows import ODD, documents, text


def code_length(own, data):
    total = 0.0
    for i in range(len(data)):
        context = data[max(0, i - 3) : i]
        while True:
            seen = {g: n for g, n in own.items() if g[:-1] == context}
            all_of = sum(seen.values()) + len(seen)
            if context + data[i : i + 1] in seen:
                total += np.log2(all_of / seen[context + data[i : i + 1]])
                break
            total += np.log2(all_of / len(seen)) if seen else 0
            if not context:
                total += 8
                break
            context = context[1:]
    return total


def test_code_lengths_are_exact():
    counts = {}
    for language, line in (("a", b"the cat sat on the mat"), ("b", b"le chat est la")):
        own = counts.setdefault(language, {})
        for i in range(len(line)):
            for n in range(1, min(4, i + 1) + 1):
                own[line[i - n + 1 : i + 1]] = own.get(line[i - n + 1 : i + 1], 0) + 1
    texts = [b"the chat", b"", b"zq the", b"t"]
    bits = build_trees(counts).code_lengths(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert np.allclose(bits, [[code_length(counts[x], t) for x in "ab"] for t in texts], atol=1e-4)


def test_languages_held_out_and_odd(spark, sf):
    found = document_languages(spark, sf).where("held_out").join(spark.read.parquet(f"{sf}/documents.parquet"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    docs = documents(spark, ODD)
    trees = train_trees(docs)
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, trees).collect()}
    assert got == {i: "en" if any(c.isalpha() for c in t or "") else "und" for i, t in enumerate(ODD)} | {None: "en"}
    nothing = identify_languages(docs, train_trees(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_toxicity_held_out_and_odd(spark, data_root):
    root = f"{data_root}/sf0.1"
    held = document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert held.where("predicted = toxic").count() > 0.95 * held.count()
    docs = documents(spark, [*ODD, *(text(i, 30) + (" you idiot" if i % 2 else "") for i in range(80))])
    labels = spark.createDataFrame([(i, (i - len(ODD)) % 2 if i >= len(ODD) else None) for i in range(91)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = model.score(docs).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert fit_toxicity(docs, labels.limit(0)).score(docs).count() == docs.count()


def test_licenses(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    docs = documents(spark, [*ODD, text(4, 100) + "\n" + notice + "\n" + text(5, 90), "Released under the MIT License.", "License to be quiet under the bridge"])
    got = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    assert got == {(len(ODD), "GPL-3.0"), (len(ODD) + 1, "MIT")}
    assert license_notices(docs.limit(0)).count() == 0


def test_notice_of_three_words(spark):
    docs = documents(spark, [text(4, 101) + "\nAll rights reserved.\n" + text(5, 90), "All rights reserved.", "all the rights are reserved"])
    got = {(r.doc_id, r.license, r.containment) for r in license_notices(docs).collect()}
    assert got == {(i, "LicenseRef-All-Rights-Reserved", 1.0) for i in (0, 1)}


def test_notices_in_comments_and_without_full_stop(spark):
    apache = " ".join(max((body for name, body in NOTICES if name == "Apache-2.0"), key=len).split())
    headers = ["\n".join(sign + line for line in textwrap.wrap(apache, 76)) + "\n" + text(6, 80) for sign in (" * ", "# ")]
    docs = documents(spark, [*headers, "Licensed under the Apache License, Version 2.0", "Licensed under the MIT License (see LICENSE)"])
    found = license_notices(docs, tuple(n for n in NOTICES if n[0] != "Apache-2.0" or len(n[1]) > 100)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "Apache-2.0"), (1, "Apache-2.0"), (3, "MIT")}
    assert {(r.doc_id, r.license) for r in license_notices(docs).collect()} == {(0, "Apache-2.0"), (1, "Apache-2.0"), (2, "Apache-2.0"), (3, "MIT")}
