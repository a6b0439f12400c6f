"""Cut passages that an earlier document, or an earlier part of the same one, already has.

Lines are cut into units at sentence ends and before capitalised words that
follow small ones, since a pasted passage often starts and ends within a line.
Units are normalised, hashed and grouped over all documents. The occurrence
with the smallest (document id, place) is kept; runs of later occurrences that
together have enough words are cut out. Short boilerplate stays, as it carries
too little text to matter and often belongs to the document.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import read_corpus, unused_name

ship_by_value(sys.modules[__name__])

#: Runs of repeated units with fewer words stay.
MIN_WORDS = 30
#: Texts cut before their results leave the Python worker.
TEXTS_AT_ONCE = 1000
#: Characters of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: So many of them count as a word.
UNSPACED_A_WORD = 2
BOUNDARY = re.compile(r"\s*\n\s*|(?<=[.!?]) +|(?<=[a-zß-öø-ÿα-ωа-я,;:]) +(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я])")
SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
CUT = StructType([StructField("text", StringType()), StructField("removed", ArrayType(SPAN))])


def unit_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every unit of a text, in code points; white space around units belongs to none."""
    starts, ends = [0], []
    for gap in BOUNDARY.finditer(text):
        ends.append(gap.start())
        starts.append(gap.end())
    return [(a, b) for a, b in zip(starts, [*ends, len(text)]) if a < b]


def unit_digest(unit: str) -> int:
    """Signed 64-bit hash of a unit without regard to letter case, white space and punctuation at its end."""
    words = " ".join(unit.lower().split()).rstrip(".,;:!?")
    return xxhash.xxh64_intdigest(words.encode()) - (1 << 63)


def word_count(text: str) -> int:
    """Words of a text, about, also in scripts without spaces."""
    return len(UNSPACED.sub(" ", text).split()) + len(UNSPACED.findall(text)) // UNSPACED_A_WORD


def cut_runs(text: str, places: set[int], min_words: int = MIN_WORDS) -> tuple[str, list[tuple[int, int]]]:
    """The text without long runs of the units at ``places``, and the spans of the text that were cut."""
    spans = unit_spans(text)
    removed, kept, at, i = [], [], 0, 0
    while i < len(spans):
        j = i
        while j < len(spans) and j in places:
            j += 1
        if j > i and word_count(text[spans[i][0] : spans[j - 1][1]]) >= min_words:
            start, end = spans[i][0], spans[j][0] if j < len(spans) else len(text)
            removed.append((start, end))
            kept.append(text[at:start])
            at = end
        i = max(j, i + 1)
    return "".join([*kept, text[at:]]), removed


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        counts, digests = [], []
        for text in batch.column(2):
            text = text.as_py()
            found = [unit_digest(text[a:b]) for a, b in unit_spans(text)]
            counts.append(len(found))
            digests += found
        if digests:
            places = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
            columns = [pa.array(np.repeat(ids, counts)), pa.array(np.repeat(versions, counts)), pa.array(places), pa.array(digests, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "version", "place", "digest"])


def repeated_units(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, ``version`` and ``places`` of the units of each document that occur earlier; only documents that have any.

    The version is a hash of the text, which keeps different texts under one id apart.
    """
    texts = docs.select(F.col(doc_id).cast("long"), F.hash(text), text).filter(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
    units = texts.mapInArrow(_units, "id long, version int, place int, digest long")
    first = (
        units.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "version", "place")).alias("first"))
        .filter(F.col("times") > 1)
        .drop("times")
    )
    later = units.join(first, "digest").filter(F.struct("id", "version", "place") != F.col("first"))
    return later.groupBy("id", "version").agg(F.collect_set("place").alias("places"))


@F.pandas_udf(CUT)
def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, places in batches:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            rows = []
            for text, found in zip(texts[at : at + TEXTS_AT_ONCE], places[at : at + TEXTS_AT_ONCE]):
                if text is None or found is None or not len(found):
                    rows.append((text, []))
                else:
                    text, removed = cut_runs(text, set(found.tolist()))
                    rows.append((text, [{"start": a, "end": b} for a, b in removed]))
            yield pd.DataFrame(rows, columns=["text", "removed"])


def without_repeats(docs: DataFrame, removed: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``.

    The new column ``removed`` has the start and end of every cut in the
    original text, in code points. No row goes: a text that is all repeats
    becomes empty. Null texts and documents without an id stay as they are;
    rows that repeat an id and its text count as one document.
    """
    found_id, found_version, found_places, cut = (unused_name(docs, n) for n in ("found_id", "found_version", "found_places", "cut_text"))
    found = repeated_units(docs, doc_id, text).toDF(found_id, found_version, found_places)
    same = (F.col(doc_id) == F.col(found_id)) & (F.hash(text) == F.col(found_version))
    joined = docs.join(found, same, "left").withColumn(cut, _cut(F.col(text), F.col(found_places)))
    columns: list[Column] = [F.col(cut)["text"].alias(c) if c == text else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.col(cut)["removed"].alias(removed))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's id, its text without repeated passages, and the spans that were cut."""
    return without_repeats(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), "removed")
