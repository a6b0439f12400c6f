"""Split labelled documents into learning and held-out rows, and draw bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, characters: int
) -> tuple[list[bytes], list[int]]:
    """Up to ``rows`` texts of each label 0 and 1, picked by a hash of the id, and their labels.

    Of longer texts it takes a window of ``characters`` at a place that depends
    on the id. Only the picked rows leave the cluster. ``docs`` has ``doc_id``
    and ``text``; ``labels`` has ``doc_id`` and ``label``.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64(F.lit("sample"), "doc_id")
    picked = [known.filter(F.col("label") == x).distinct().orderBy(order, "doc_id").limit(rows) for x in (0, 1)]
    start = F.pmod(order, F.greatest(F.length("text") - characters, F.lit(0)) + 1) + 1
    found = (
        docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .select("doc_id", "label", F.substring("text", start.cast("int"), F.lit(characters)).alias("text"))
        .limit(4 * rows)
        .collect()
    )
    found.sort(key=lambda r: (r.doc_id, r.label, r.text or ""))
    return [(r.text or "").encode() for r in found], [r.label for r in found]
