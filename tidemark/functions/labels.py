"""Render a metric's label map as stable text, so series can be grouped and compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels_text(labels: Column) -> Column:
    """'k=v' pairs sorted by key and joined by ','; '' for an empty map."""
    pairs = F.transform(
        F.array_sort(F.map_entries(labels)),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))),
    )
    return F.coalesce(F.array_join(pairs, ","), F.lit(""))


def label_value(labels: Column, key: str) -> Column:
    """One label's value, null when absent."""
    return F.try_element_at(labels, F.lit(key))
