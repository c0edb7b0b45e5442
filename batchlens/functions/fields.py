"""Positional fields of delimited lines, and strict number checks.

Lines are split at every occurrence of a literal separator with empty fields
kept, including trailing ones, so two separators in a row give an empty field.
Field access beyond the end of a line yields NULL rather than an error, and
every validity test treats NULL as invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is 1 to 18 ASCII digits always fits a signed 64-bit number.
DIGITS_1_TO_18 = r"^[0-9]{1,18}\z"
# Optional sign and ASCII digits, no spaces; range is checked by a 32-bit cast.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def split_fields(line: Column | str, sep: str) -> Column:
    """All fields of ``line`` split at a literal ``sep``, empty fields kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field ``index``; NULL when the line is shorter."""
    return F.get(fields, index)


def is_true(condition: Column) -> Column:
    """NULL-safe test: NULL counts as false."""
    return F.coalesce(condition, F.lit(False))


def reason_unless(valid: Column, reason: Column) -> Column:
    """NULL for valid rows; ``reason`` (evaluated only for the others) otherwise.

    Keeping the validity test to one cheap expression means the filter that
    keeps the readable rows never evaluates the detailed diagnosis.
    """
    return F.when(is_true(valid), F.lit(None).cast("string")).otherwise(reason)


def digits_1_to_18(text: Column) -> Column:
    return is_true(text.rlike(DIGITS_1_TO_18))


def as_long(text: Column) -> Column:
    """Digits-only text as a 64-bit number; NULL for anything else."""
    return F.when(digits_1_to_18(text), text.cast("long"))


def as_int32(text: Column) -> Column:
    """Signed decimal text as a 32-bit number; NULL for padding, fractions or overflow."""
    return F.when(is_true(text.rlike(SIGNED_DIGITS)), text.try_cast("int"))
