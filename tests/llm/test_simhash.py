import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash


def bitwise_fingerprint(text):
    words = [w for w in (text or "").encode().lower().replace(b"\n", b" ").replace(b"\t", b" ").split(b" ") if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "One TWO", "one two three", "É a b c d\ne f", "x y " * 400])
def test_fingerprint_matches_bit_counting(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == bitwise_fingerprint(text)


def brute_force_groups(values):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("tile", [4096, 7])
def test_groups_match_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**63), 2**63 - 1, 12)
    values = [0, 0, -1]
    for c in centres:
        for _ in range(25):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            value = (int(c) & (2**64 - 1)) ^ sum(1 << int(b) for b in flips)
            values.append(value - (1 << 64) if value >> 63 else value)
    prints = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(prints).collect()}
    assert [got[i] for i in range(len(values))] == brute_force_groups(values)


def test_stage_keeps_one_of_each_group_and_all_columns(spark):
    # Made-up rows, some with an extra column that has the name of a helper column.
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(1, long, "a"), (2, long, "b"), (3, long + " end", "c"), (4, None, "d"), (5, "", "e"), (6, "other words here", None), (None, long, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy_id string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1, 4, 6, None} <= ids and not ids & {2, 5}
    assert simhash.one_of_each_group(docs.filter(F.lit(False))).count() == 0


def test_only_the_near_copy_goes_of_different_texts_under_one_id(spark):
    # Made-up rows; only the first text of id 2 is a copy.
    first, other = (" ".join(f"{w}{i}" for i in range(400)) for w in "wx")
    docs = spark.createDataFrame([(1, first), (2, first), (2, other)], "doc_id long, text string")
    assert sorted(tuple(r) for r in simhash.one_of_each_group(docs).collect()) == [(1, first), (2, other)]
