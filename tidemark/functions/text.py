"""Text predicates as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(col: Column, pattern: str) -> Column:
    """True iff the whole value matches ``pattern``; null when ``col`` is null.

    ``\\A`` and ``\\z`` anchor at the very start and end, so a trailing newline
    fails; ``(?s)`` lets ``.`` match any character. Java's ``\\d`` is ASCII only.
    """
    return col.rlike(rf"(?s)\A(?:{pattern})\z")


def is_blank(col: Column) -> Column:
    """True for null or ''; never null. Whitespace is not blank."""
    return F.coalesce(col == F.lit(""), F.lit(True))


def code_points(col: Column) -> Column:
    """Length in Unicode code points (an emoji counts 1)."""
    return F.length(col)
