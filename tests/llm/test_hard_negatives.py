import itertools
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import hard_negatives as mining


def brute_force(rows, anchors, positives, negatives):
    """Rows are a dictionary of whole vectors and labels by id."""
    found = {}
    for a in anchors:
        vector, label = rows[a]
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in rows.items() if i != a and len(v) == len(vector)]
        scored.sort()
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            window = [(i, -s) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            if window:
                found[a, positive, -score] = window[:negatives]
    return found


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = mining.curve_position(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_scores_lie_within_a_blocks_limits_and_the_best_in_needed_blocks():
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (30, 6))
    blocks = centres[:, None] + rng.integers(-9, 9, (30, 8, 6))
    anchors = centres[:5] + 1
    least, most = mining.score_limits(anchors, blocks.min(axis=1), blocks.max(axis=1))
    scores = np.einsum("ad,brd->abr", anchors, blocks)
    assert (least <= scores.min(axis=2)).all() and (scores.max(axis=2) <= most).all()
    every, skipped = np.ones(30, bool), 0
    for i in range(5):
        for window in (mining.ANY_SCORE, (1000, 60000), (10**7, 10**8)):
            needed = mining.needed_blocks(least[i], most[i], np.full(30, 8), every, every, window, 10)
            fit = np.sort(scores[i][(scores[i] >= window[0]) & (scores[i] <= window[1])])[-10:]
            holding = np.isin(scores[i], fit[fit > fit[0]] if len(fit) else fit).any(axis=1)
            assert needed[holding].all()
            skipped += (~needed).sum()
    assert skipped > 200


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_brute_force(spark, monkeypatch, small):
    if small:
        for name, size in (("BLOCK_ROWS", 7), ("TILE_ANCHORS", 4), ("BLOCKS_READ", 3), ("BLOCKS_WEIGHED", 10)):
            monkeypatch.setattr(mining, name, size)
    rng = np.random.default_rng(2)
    made = rng.standard_normal((300, 12)) / 4
    made[100:140] = made[3]
    vectors = {i: (v.tolist(), int(rng.integers(0, 3)) if i % 3 else 1) for i, v in enumerate(made)}
    vectors |= {500 + i: ([1.0, i / 8], i % 2) for i in range(8)} | {600: ([0.0] * 12, 0), 610: ([], 1), 611: ([], 2), 620: ([3e6] * 12, 0), 630: ([-2e6, *[1e6] * 11], 1)}
    odd = [(700, None, 1), (710, [1.0] * 12, None), (720, [None] * 12, 1), (730, [float("nan")] * 12, 1), (740, [float("inf")] * 12, 1), (None, [1.0] * 12, 1)]
    table = [(i, *v) for i, v in vectors.items()]
    df = spark.createDataFrame([*table, table[20], *odd], "vec_id long, embedding array<double>, label int")
    rows = mining.whole_vectors(df)
    found = defaultdict(list)
    for r in sorted(mining.hard_negatives(rows, rows.filter("vec_id % 10 = 0"), positives=3, negatives=6).collect(), key=lambda r: r["rank"]):
        found[r.anchor_id, r.positive_id, r.positive_score].append((r.negative_id, r.negative_score))
        assert r["rank"] == len(found[r.anchor_id, r.positive_id, r.positive_score])
    whole = {i: ([int(np.floor(256 * x)) for x in v], label) for i, (v, label) in vectors.items()}
    assert found == brute_force(whole, [i for i in vectors if i % 10 == 0], 3, 6)


def test_empty_table(spark):
    rows = mining.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert mining.hard_negatives(rows, rows).count() == 0
