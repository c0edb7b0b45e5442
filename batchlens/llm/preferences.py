"""Training examples from preferred and rejected conversations.

Two conversations that begin with the same turns differ only in what follows.
The shared beginning is rendered once as the prompt; the rest of each becomes a
completion with a mask, the character spans that training should score, which
are the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from one row for each turn (``conv_id, turn, role, text``), in the order of turn.

    Rows that repeat exactly count once; rows with a null conv_id are left out.
    """
    turn = F.struct("turn", "role", F.col("text").cast("string").alias("text"))
    grouped = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("all"))
    return grouped.select("conv_id", F.transform("all", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _rendered(turn: Column) -> Column:
    return F.concat(_opening(turn), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _mask(turns: Column) -> Column:
    """``start, stop`` of the characters that assistant turns consist of, their end mark included."""
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        stop = state["at"] + F.length(_rendered(turn))
        span = F.struct((state["at"] + F.length(_opening(turn))).alias("start"), (stop - 1).alias("stop"))
        scored = F.coalesce(turn["role"] == "assistant", F.lit(False))
        return F.struct(stop.alias("at"), F.when(scored, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add)["spans"]


def preference_examples(pairs: DataFrame) -> DataFrame:
    """One row for each row of ``pair_id, chosen, rejected`` (arrays of turns with ``role, text``).

    Returns ``pair_id, shared_turns, prompt, chosen_completion, chosen_mask, rejected_completion,
    rejected_mask``.  The prompt is the longest beginning that both have in common; turns are equal when
    role and text are, nulls included.  A null or empty conversation shares nothing and has an empty
    completion; two equal ones have only a prompt.  Null and repeated pair_ids are kept; other columns
    are ignored.
    """
    none = F.expr(f"cast(array() as {TURNS})")
    both = pairs.select("pair_id", *(F.coalesce(F.col(c).cast(TURNS), none).alias(c) for c in ("chosen", "rejected")))
    alike = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b) & a.isNotNull())
    first_difference = F.array_position(alike, False)
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    shared = both.withColumn("shared_turns", F.when(first_difference > 0, first_difference - 1).otherwise(shorter).cast("int"))
    rest = lambda c: F.slice(c, F.col("shared_turns") + 1, F.size(c))
    split = shared.select("pair_id", "shared_turns", F.slice("chosen", F.lit(1), F.col("shared_turns")).alias("begin"), rest("chosen").alias("good"), rest("rejected").alias("bad"))
    return split.select(
        "pair_id", "shared_turns", _text(F.col("begin")).alias("prompt"), _text(F.col("good")).alias("chosen_completion"), _mask(F.col("good")).alias("chosen_mask"),
        _text(F.col("bad")).alias("rejected_completion"), _mask(F.col("bad")).alias("rejected_mask"),
    )
