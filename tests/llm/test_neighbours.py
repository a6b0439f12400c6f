import numpy as np
import pytest

from tidemark.llm import neighbours


def brute_force(vectors, queries, k):
    found = {}
    for q in queries:
        scored = [(-float((np.array(vectors[q]) * np.array(v)).sum()), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        found[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return found


@pytest.mark.parametrize("block", [1000, 16])
def test_neighbours_equal_brute_force(spark, monkeypatch, block):
    for name, size in (("CANDIDATE_BLOCK", block), ("QUERY_BLOCK", block), ("MERGED_TILES", 3)):
        monkeypatch.setattr(neighbours, name, size)
    rng = np.random.default_rng(1)
    made = rng.standard_normal((150, 12)) * 10.0 ** rng.integers(-3, 4, (150, 1))
    vectors = {i: v.tolist() for i, v in enumerate(made)} | {200 + i: made[3].tolist() for i in range(30)} | {300: [1.0, 2.0], 301: [2.0, 1.0]}
    odd = [(400, None), (401, []), (402, [0.0] * 12), (403, [float("nan")] * 12), (404, [None] * 12), (405, [float("inf")] * 12), (None, [1.0] * 12)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    clean = neighbours.usable(df, "vec_id", "embedding").cache()
    got = {}
    for r in sorted(neighbours.nearest(clean, clean.filter("vec_id % 10 = 0"), k=5).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == brute_force(vectors, [i for i in vectors if i % 10 == 0], 5)


def test_repeated_query_rows_are_one_query(spark):
    vectors = {i: v.tolist() for i, v in enumerate(np.random.default_rng(2).standard_normal((60, 8)))}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    asked = df.filter("vec_id < 2")
    rows = neighbours.nearest(df, asked.unionByName(asked), k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in rows] == [
        (q, n, i) for q, best in brute_force(vectors, [0, 1], 5).items() for n, (i, _) in enumerate(best, 1)
    ]


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(df, df).count() == 0
