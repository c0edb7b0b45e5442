"""Apportionment against seat-by-seat allocation, source shares, and preference formatting."""

from __future__ import annotations

import random

import pytest

from batchlens.llm.mixing import apportion, mix_sources, shared_out
from batchlens.llm.preferences import preference_examples
from rows import ODD, documents, text


def test_apportion_gives_each_seat_to_the_highest_quotient():
    rng = random.Random(1)
    for _ in range(300):
        votes = [rng.choice([0, 1, 2, 3, rng.random() * 50]) for _ in range(rng.randint(1, 7))]
        most, seats = [rng.randint(0, 30) for _ in votes], rng.randint(0, 60)
        held = [0] * len(votes)
        for _ in range(seats):
            free = [(-v / (2 * h + 1), i) for i, (v, h, m) in enumerate(zip(votes, held, most)) if v > 0 and h < m]
            if free:
                held[min(free)[1]] += 1
        assert apportion(votes, most, seats).tolist() == held


def test_targets_stop_at_three_times_the_size():
    assert shared_out([10, 100, 100], [5, 2, 1], 210).tolist() == pytest.approx([30, 120, 60])
    assert shared_out([0, 0], [5, 2], 0).tolist() == [0, 0]


def test_each_source_comes_near_its_target(spark):
    docs = documents(spark, [*ODD, *(text(i, 20 + i) for i in range(200))])
    rows = mix_sources(docs, keep=["source"]).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5), keep=["source"]).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_preference_examples(spark):
    """Made-up turns: a shared start, equal conversations, and missing ones."""
    ask, good, bad, more = ("user", "hi?"), ("assistant", "yes"), ("assistant", None), ("user", "why")
    rows = [(1, [ask, good], [ask, bad, more], "x"), (2, [ask], [ask], "x"), (3, None, [good], "x"), (None, [], None, "x"), (4, [good, ask], [ask, good], "x")]
    turns = "array<struct<role:string,text:string>>"
    got = {r.pair_id: r for r in preference_examples(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}, prompt string")).collect()}
    assert {k: r.shared_turns for k, r in got.items()} == {1: 1, 2: 1, 3: 0, None: 0, 4: 0}
    assert got[1].prompt == "<|user|>\nhi?<|end|>\n" and got[1].chosen_completion == "<|assistant|>\nyes<|end|>\n"
    scored = lambda text, mask: [text[a:b] for a, b in mask]
    assert scored(got[1].chosen_completion, got[1].chosen_mask) == ["yes<|end|>"]
    assert scored(got[1].rejected_completion, got[1].rejected_mask) == ["<|end|>"]
    assert (got[2].chosen_completion, got[2].chosen_mask, got[3].prompt) == ("", [], "")
    assert scored(got[4].rejected_completion, got[4].rejected_mask) == ["yes<|end|>"]
