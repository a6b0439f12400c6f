import random

import pytest

from tidemark.operators.linking import connected_components


def brute_force(links):
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_repeated_merging(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)]
    links += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    rng.shuffle(links)
    df = spark.createDataFrame([*links, (5, 5), (None, 3), *links[:5]], "x long, y long")
    got = {r.node: r.component for r in connected_components(df, "x", "y").collect()}
    assert got == brute_force(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string"), "x", "y").count() == 0
