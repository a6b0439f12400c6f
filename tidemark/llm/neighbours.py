"""Nearest neighbours by inner product, from a join of vector blocks.

Queries and candidates are dealt out to blocks. For every pair of blocks one
task multiplies vectors rounded to 8-bit integers. What rounding leaves out is
bounded by the norms of both vectors and their remainders, so a tile knows
which pairs can't be among a query's best; the rest are computed again from
the original numbers in double precision. Heaps merge the best of all tiles,
a few hundred tiles at a time.

The products of two integer blocks are computed in single precision, which is
exact here: no sum exceeds 2 ** 24 up to 1,040 dimensions. Longer vectors are
multiplied in parts.
"""

from __future__ import annotations

import heapq
import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import checkpointed, read_corpus

ship_by_value(sys.modules[__name__])

NEIGHBOURS = 20
#: Vectors in a block of queries and of candidates, about.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
EXACT_DIMENSIONS = 1040
#: Tiles whose results one heap merges.
MERGED_TILES = 256
#: Pairs computed in double precision at once.
EXACT_PAIRS = 1 << 17
FOUND = "query_id long, vec_id long, score double, tile long"
MERGED = "query_id long, rank int, vec_id long, score double, tile long"


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that have only finite numbers and are not zero."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(embedding, lambda x: x != 0)
    return vectors.filter(F.col(vec_id).isNotNull() & fine).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, and the norms of the rounded vectors and of the remainders."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    near = whole * scale[:, None]
    return whole, scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = range(0, a.shape[1], EXACT_DIMENSIONS)
    return sum((a[:, i : i + EXACT_DIMENSIONS].astype(np.float32) @ b[:, i : i + EXACT_DIMENSIONS].astype(np.float32).T).astype(np.float64) for i in parts)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Up to ``k`` nearest candidates of each query in one tile, with scores in double precision."""
    whole_q, scale_q, norm_q, rest_q = rounded(queries)
    whole_v, scale_v, norm_v, rest_v = rounded(vectors)
    about = _products(whole_q, whole_v) * scale_q[:, None] * scale_v
    # |q v - q' v'| <= |q'| |v - v'| + |q - q'| (|v'| + |v - v'|), and a little for the sums themselves
    error = norm_q[:, None] * rest_v + rest_q[:, None] * (norm_v + rest_v)
    error += 1e-12 * (norm_q + rest_q)[:, None] * (norm_v + rest_v)
    own = query_ids[:, None] == ids
    low = np.where(own, -np.inf, about - error)
    floor = np.partition(low, -k, axis=1)[:, -k] if k < low.shape[1] else np.full(len(low), -np.inf)
    rows, columns = np.nonzero((about + error >= floor[:, None]) & ~own)
    scores = np.empty(len(rows))
    for i in range(0, len(rows), EXACT_PAIRS):
        part = slice(i, i + EXACT_PAIRS)
        scores[part] = (queries[rows[part]] * vectors[columns[part]]).sum(axis=1)
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    best = place < k
    return pd.DataFrame({"query_id": query_ids[rows[best]], "vec_id": ids[columns[best]], "score": scores[best]})


def _placed(side: DataFrame, name: str, values: str, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
    """Vectors under new names, each in its own block and beside every block of the other side."""
    return side.select(
        F.col("vec_id").alias(name), F.col("embedding").cast("array<double>").alias(values), F.size("embedding").alias(f"{name}_length"),
        F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, by ``rank``.

    Both have ``vec_id`` and ``embedding``, as from ``usable``. A query is no
    neighbour of itself, equal scores go by the smaller id, and vectors of
    different lengths are not compared. Ids that repeat among the candidates
    count as often as they occur. A query id that repeats is one query; if its
    vectors differ, the smallest in array order counts.
    """
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = [max(1, math.ceil(n / size)) for n, size in ((vectors.count(), CANDIDATE_BLOCK), (queries.count(), QUERY_BLOCK))]
    candidates = _placed(vectors, "vec_id", "embedding", "candidate_block", blocks[0], "query_block", blocks[1])
    asked = _placed(queries, "query_id", "query", "own_block", blocks[1], "other_block", blocks[0])

    def tile(key: tuple, found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "tile": []})
        best = nearest_in_tile(
            wanted["query_id"].to_numpy(), np.stack(wanted["query"]), found["vec_id"].to_numpy(), np.stack(found["embedding"]), k
        )
        return best.assign(tile=key[1])

    tiles = candidates.groupBy("vec_id_length", "candidate_block", "query_block")
    found = tiles.cogroup(asked.groupBy("query_id_length", "other_block", "own_block")).applyInPandas(tile, FOUND)

    def merge(key: tuple, tiles: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(-tiles["score"], tiles["vec_id"]))
        ranks = range(1, len(best) + 1)
        return pd.DataFrame({"query_id": key[0], "rank": ranks, "vec_id": [v for _, v in best], "score": [-s for s, _ in best], "tile": key[1]})

    left = blocks[0]
    while True:
        left = math.ceil(left / MERGED_TILES)
        found = found.withColumn("tile", F.floor(F.col("tile") / MERGED_TILES))
        found = found.groupBy("query_id", "tile").applyInPandas(merge, MERGED)
        if left == 1:
            return found.drop("tile")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by id, nearest first."""
    vectors = checkpointed(usable(read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding"), "vec_id", "embedding"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
