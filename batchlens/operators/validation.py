"""Separating readable rows from unreadable ones.

A parser tags every input row with a rejection reason (NULL when the row is
readable).  :func:`split_valid` then either fails the job on an unreadable row
(``on_error="fail"``) or routes such rows, with their identifying columns and
reason, to a quarantine DataFrame (``on_error="quarantine"``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("quarantine", "fail")


class Parsed(NamedTuple):
    """Typed rows of the readable input, and the unreadable input with a reason."""

    rows: DataFrame
    rejects: DataFrame


def split_valid(
    tagged: DataFrame,
    reason: Column,
    row_columns: Sequence[Column | str],
    reject_columns: Sequence[str],
    on_error: str,
    what: str,
) -> Parsed:
    """Split ``tagged`` on ``reason`` (NULL means readable).

    With ``on_error="fail"`` any evaluated unreadable row raises an error naming
    its first reject column (the row's position); ``rejects`` is then empty.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    marked = tagged.withColumn("_reason", reason)
    bad = F.col("_reason").isNotNull()
    rejects = marked.where(bad).select(*reject_columns, F.col("_reason").alias("reason"))
    if on_error == "fail":
        where = F.col(reject_columns[0]).cast("string")
        check = F.when(~bad, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"unreadable {what} at {reject_columns[0]} "), where, F.lit(": "), F.col("_reason")))
        )
        return Parsed(marked.where(check).select(*row_columns), rejects.where(F.lit(False)))
    return Parsed(marked.where(~bad).select(*row_columns), rejects)


def write_rejects(rejects: DataFrame, path: str, mode: str = "error") -> None:
    """Store quarantined rows as Parquet for later inspection."""
    rejects.write.mode(mode).parquet(path)


def write_parsed(parsed: Parsed, out: str, quarantine: str, mode: str = "error") -> None:
    """Store the typed rows at ``out`` and the unreadable input, with reasons, at ``quarantine``."""
    write_rejects(parsed.rejects, quarantine, mode)
    parsed.rows.write.mode(mode).parquet(out)
