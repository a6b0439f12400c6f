import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, k):
    held = [(i, c) for i, text in docs if (c := Counter(TERM.findall((text or "").translate(LOWER))))]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    having = Counter(t for _, c in held for t in c)
    best = {}
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) for t in TERM.findall((text or "").translate(LOWER))}
        scored = []
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, i is not None, i or 0, i))
        if scored:
            best[item] = [(i, -s) for s, _, _, i in sorted(scored)[:k]]
    return best


def made_up():
    rng = random.Random(3)
    words = [[f"{p}{i}" for i in range(80)] for p in ("a", "Ü", "7", "日")]
    text = lambda: rng.choice([" ", "\n", ", ", "_"]).join(rng.choices(rng.choice(words), [1 / (i + 1) for i in range(80)], k=rng.randint(1, 60)))
    docs = [(i, text()) for i in range(700)] + [(900, None), (901, ""), (902, "..."), (None, "a0 a1 a2"), (903, "a3 " * 5000), (5, "a1 a2")]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]
    items = [(i, text()) for i in range(40)] + [(50, docs[7][1]), (51, None), (52, ""), (53, "unknown"), (54, "A0 a0 ü1 Ü1")]
    return docs, items


@pytest.mark.parametrize("blocks", [False, True])
def test_best_documents_equal_brute_force(spark, monkeypatch, blocks):
    if blocks:
        for name, size in (("TREE_DOCUMENTS", 200), ("LEAF_DOCUMENTS", 4), ("QUERIES_AT_ONCE", 15), ("SPLIT_BYTES", 50), ("COUNTED_TOGETHER", 9)):
            monkeypatch.setattr(ranked_search, name, size)
    docs, items = made_up()
    texts = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    found = ranked_search.ranked_documents(texts, asked, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r.item_id, r["rank"])):
        got[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == brute_force(docs, items, 7)


def test_no_score_exceeds_the_bounds_of_its_balls(monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 4)
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(90, rng.integers(1, 30), replace=False)) + 90 * (i % 3) for i in range(100)]
    rows += [rows[0]] * 10
    offsets, terms = np.cumsum([0, *map(len, rows)]), np.concatenate(rows)
    values, weights = rng.integers(1, 10**6, len(terms)), rng.integers(0, 9000, 270)
    values[offsets[100] :] = np.tile(values[: len(rows[0])], 10)
    roots = np.sqrt(weights)
    tree = ranked_search.BallTree(np.arange(110), offsets, terms, values, roots)
    for query in (rows[5], rows[60], np.arange(270)):
        own = np.zeros(270, np.int64)
        own[query] = weights[query]
        scores = np.add.reduceat(own[tree.terms] * tree.values, tree.offsets[:-1])
        bounds = tree.bounds(query, roots)
        for leaf, (first, last) in enumerate(zip(tree.cuts[:-1], tree.cuts[1:])):
            node = tree.first_leaf + leaf
            while True:
                assert bounds[node] >= scores[first:last].max()
                if node == 0:
                    break
                node = (node - 1) // 2
    # documents of other kinds are told apart without being scored
    assert (tree.bounds(rows[5], roots)[tree.first_leaf :] < 1).sum() > 10


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0
