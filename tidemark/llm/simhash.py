"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Candidates come from pigeonring filtering. Cut a 64-bit fingerprint into a
ring of eight bytes. If two fingerprints differ in at most ``b`` bits, then
from some byte on, going round the ring, the first ``n`` bytes together differ
in at most ``n * b / 8`` bits for every ``n``. For three bits this means: the
first two bytes are equal and the next three hold one difference at most, so
two of those three are equal too. Fingerprints therefore meet in buckets keyed
by the first byte's place and four equal bytes; there the whole chain of
budgets is checked, and only what is left gets the full comparison.

Copies share a fingerprint and count as one, and buckets report just enough
links to connect what belongs together, so no group is expanded into pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import checkpointed, read_corpus, unused_name
from tidemark.operators.linking import connected_components

ship_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 8
#: Bytes of a chain that a bucket's fingerprints share: the first two and two of the next three.
SHARED_BYTES = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))
#: Larger buckets are compared in square tiles of at most twice this many fingerprints.
TILE_ROWS = 4096


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words or null.

    A-Z are lower-cased, words are separated by ASCII white space, and every
    shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _bucket_keys(value: Column) -> Column:
    """The keys of all buckets of a fingerprint; the place of the chain's first byte is in the top bits."""
    keys = []
    for start in range(SEGMENTS):
        turned = value if start == 0 else F.shiftrightunsigned(value, 8 * start).bitwiseOR(F.shiftleft(value, 64 - 8 * start))
        for k, shared in enumerate(SHARED_BYTES):
            mask = sum(0xFF << 8 * i for i in shared)
            keys.append(turned.bitwiseAND(F.lit(mask)).bitwiseOR(F.lit((start * len(SHARED_BYTES) + k) << 40)))
    return F.array(*keys)


def within_budgets(value: np.uint64, others: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Places in ``others`` of the fingerprints that ``value`` links to by a chain from byte ``start``.

    Only lengths after which the budget grows need a check; the last is the
    whole ring, which is the full comparison.
    """
    differ = others ^ value
    if start:
        differ = (differ >> np.uint64(8 * start)) | (differ << np.uint64(64 - 8 * start))
    places = np.arange(len(others))
    for n in range(1, SEGMENTS + 1):
        budget = n * max_bits // SEGMENTS
        if n == SEGMENTS or (n + 1) * max_bits // SEGMENTS > budget:
            left = np.bitwise_count(differ & np.uint64((1 << 8 * n) - 1)) <= budget
            differ, places = differ[left], places[left]
    return places


def connecting_links(values: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links, as places in ``values``, that connect all that is connected by chains from byte ``start``.

    Whatever is linked to a visited fingerprint leaves the rest, so a dense
    group costs about one pass and gives one link for each member.
    """
    links, rest = [], np.arange(len(values))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = within_budgets(values[at], values[rest], start, max_bits)
            found = rest[near]
            links += [(at, other) for other in found]
            queue += list(found)
            rest = np.delete(rest, near)
    return links


def _runs(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[list[np.ndarray]]:
    """Consecutive rows that agree in the first ``columns`` columns, also across batches."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(rows[0]):
            continue
        if held:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        changes = np.any([c[1:] != c[:-1] for c in rows[:columns]], axis=0)
        ends = np.flatnonzero(changes) + 1
        for a, b in zip([0, *ends], ends):
            yield [c[a:b] for c in rows]
        held = [c[ends[-1] if len(ends) else 0 :] for c in rows]
    if held:
        yield held


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the ``member`` of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per ``fingerprint``. The links connect exactly what
    the full set of links would connect. ``max_bits`` can be 0 to 3.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    keyed = prints.select(F.explode(_bucket_keys(F.col("fingerprint"))).alias("bucket"), "fingerprint", "member")
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    parts = F.ceil(F.col("rows") / TILE_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiles = (
        keyed.join(sizes, "bucket")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "member")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, _, _, values, members in _runs(batches, 3):
            if len(values) > 1:
                start = (int(bucket[0]) >> 40) // len(SHARED_BYTES)
                found = np.array(connecting_links(values.view(np.uint64), start, max_bits), dtype=np.int64).reshape(-1, 2)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(members[found[:, 0]]), pa.array(members[found[:, 1]])], ["a", "b"])

    ordered = tiles.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return ordered.mapInArrow(links, "a long, b long")


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` that links reach, to rows of ``doc_id`` and ``fingerprint``.

    Rows without a ``doc_id`` link others but never name a group; a group of
    such rows alone has a null ``component_id``.
    """
    members = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("member")))
    groups = connected_components(fingerprint_links(members.filter(F.col("member").isNotNull()), max_bits), "a", "b")
    named = members.join(groups, F.col("member") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "member").alias("component_id")
    )
    return prints.join(named, "fingerprint")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, one row per row of ``documents``."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    prints = checkpointed(docs.select("doc_id", fingerprint_of(F.col("text")).alias("fingerprint")))
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with the columns it came with.

    Rows that repeat an id and its text are one document and stay together;
    of different texts under one id only near copies go. Documents without an
    id stay.
    """
    prints = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), F.hash(text).alias("version"), fingerprint_of(F.col(text)).alias("fingerprint")))
    copies = near_duplicate_groups(prints).filter(F.col("doc_id") != F.col("component_id"))
    copy_id, copy_version = unused_name(docs, "copy_id"), unused_name(docs, "copy_version")
    gone = copies.select("doc_id", "version").distinct().toDF(copy_id, copy_version)
    return docs.join(gone, (F.col(doc_id) == F.col(copy_id)) & (F.hash(text) == F.col(copy_version)), "left_anti")
