"""Rank all documents for each query text by the terms they share, exactly, with sparse ball trees.

A document is a sparse vector over the terms that the queries use, a query one
over its own terms, and a score their inner product. Tasks build a tree of balls
over some thousand documents at a time. A ball's centre and radii bound the
score of every document in it, so a query visits the most promising balls first
and stops when no other can hold a document as good as those it has. Documents
of the balls that it reaches are scored in integers.

Two things make the bounds tight enough to be useful: both vectors carry the
square root of a term's weight, and a ball has a radius for each group of terms.
Terms that similar queries use are in the same groups, so documents in another
language, for example, add little to a bound.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import best_rows, checkpointed, read_corpus

ship_by_value(sys.modules[__name__])

BEST = 10
#: A document's length counts for 90 % of its share in the mean length.
LENGTH_PERCENT = 90
#: Queries are searched together up to this number and these bytes of text.
QUERIES_AT_ONCE, QUERY_BYTES_AT_ONCE = 1000, 128 << 10
#: Documents of a tree and of a leaf, and groups of terms with a radius of their own.
TREE_DOCUMENTS, LEAF_DOCUMENTS, RADII = 8192, 64, 128
#: Documents whose terms are counted together, and bytes of a text split at once.
COUNTED_TOGETHER, SPLIT_BYTES = 256, 1 << 20
#: Relative error allowed for in squared distances and in bounds; double precision stays far below.
SQUARE_ERROR, BOUND_ERROR = 1e-11, 1e-9
#: Stands for a missing document id.
NO_ID = -(1 << 63)
COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "query int, doc_id long, score long"
#: ASCII letters in lower case and digits stay, other ASCII characters part terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def split_terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a list for each part of it."""
    text = (text or b"").translate(TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document, and which terms of ``vocabulary`` it holds how often."""
    size = len(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), COUNTED_TOGETHER):
                part = batch.slice(at, COUNTED_TOGETHER)
                lengths, keys, counts = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for row, value in enumerate(part.column(1)):
                    n = 0
                    for terms in split_terms(value.as_py()):
                        n += len(terms)
                        known = np.array([i for i in map(vocabulary.get, terms) if i is not None], np.int64)
                        found = np.unique(known + row * size, return_counts=True)
                        keys.append(found[0])
                        counts.append(found[1])
                    lengths.append(n)
                found, where = np.unique(np.concatenate(keys), return_inverse=True)
                total = np.bincount(where, np.concatenate(counts), len(found)).astype(np.int32)
                offsets = np.searchsorted(found, np.arange(len(part) + 1) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in ((found % max(size, 1)).astype(np.int32), total)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(counted, COUNTS)


def documents_with(counted: DataFrame) -> DataFrame:
    """In how many documents each term occurs; a task sends one row per term."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            here = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            here[: len(total)] += total
            total = here
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int32)), pa.array(total[terms])], ["term", "n"])

    return counted.select("terms").mapInArrow(summed, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))


class BallTree:
    """Balls around documents given by the offsets, terms and integer values of their sparse vectors.

    Node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``; the last level has the leaves.
    Terms with neighbouring numbers share a radius.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, values: np.ndarray, root_weights: np.ndarray) -> None:
        depth = max(0, math.ceil(math.log2(len(ids) / LEAF_DOCUMENTS)))
        scaled = values * root_weights[terms]
        order, cuts = _halved(offsets, terms, scaled, len(root_weights), depth)
        lengths = np.diff(offsets)[order]
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(offsets[:-1][order] - self.offsets[:-1], lengths) + np.arange(len(terms))
        self.ids, self.terms, self.values, self.cuts = ids[order], terms[places], values[places], cuts
        self.first_leaf = (1 << depth) - 1
        self._surround(scaled[places], len(root_weights))

    def _surround(self, scaled: np.ndarray, size: int) -> None:
        """Centre and radii of every ball: of the leaves from their documents, of the others from their children."""
        leaves, nodes = self.first_leaf + 1, 2 * self.first_leaf + 1
        members = np.diff(self.cuts)
        document = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))
        leaf_of = np.repeat(np.arange(leaves), members)
        leaf = leaf_of[document]
        self.centres, self.radii, weight = np.zeros((nodes, size)), np.zeros((nodes, RADII)), np.zeros(nodes)
        weight[self.first_leaf :] = members
        sums = np.bincount(leaf * size + self.terms, scaled, leaves * size).reshape(leaves, size)
        self.centres[self.first_leaf :] = sums / members[:, None]
        centre = self.centres[self.first_leaf + leaf, self.terms]
        part = document * RADII + self.terms // _group_width(size)
        inner, own = (np.bincount(part, x, len(self.ids) * RADII).reshape(-1, RADII) for x in (scaled * centre, scaled**2))
        of_centre = self._grouped(self.centres[self.first_leaf :] ** 2)[leaf_of]
        square = np.maximum(own - 2 * inner + of_centre, 0) + SQUARE_ERROR * (own + of_centre)
        self.radii[self.first_leaf :] = np.maximum.reduceat(np.sqrt(square), self.cuts[:-1])
        for node in range(self.first_leaf - 1, -1, -1):
            pair = [2 * node + 1, 2 * node + 2]
            weight[node] = weight[pair].sum()
            self.centres[node] = weight[pair] @ self.centres[pair] / weight[node]
            apart = np.sqrt(self._grouped((self.centres[pair] - self.centres[node]) ** 2))
            self.radii[node] = (apart + self.radii[pair]).max(axis=0) * (1 + BOUND_ERROR)

    @staticmethod
    def _grouped(squares: np.ndarray) -> np.ndarray:
        width = _group_width(squares.shape[1])
        return np.pad(squares, ((0, 0), (0, RADII * width - squares.shape[1]))).reshape(len(squares), RADII, width).sum(axis=2)

    def bounds(self, terms: np.ndarray, root_weights: np.ndarray) -> np.ndarray:
        """For every ball, a number that no score of its documents exceeds."""
        own = root_weights[terms]
        reach = np.sqrt(np.bincount(terms // _group_width(len(root_weights)), own**2, RADII))
        return (self.centres[:, terms] @ own + self.radii @ reach) * (1 + BOUND_ERROR)

    def search(self, best: list[tuple[int, int]], k: int, terms: np.ndarray, weights: np.ndarray, root_weights: np.ndarray) -> None:
        """Put documents that belong among the ``k`` best into the heap ``best`` of scores and negated ids.

        ``weights`` has those of the query's terms and 0 elsewhere.
        """
        bounds = self.bounds(terms, root_weights).tolist()
        open_balls = [(-bounds[0], 0)]
        while open_balls:
            bound, node = heapq.heappop(open_balls)
            if len(best) == k and -bound < best[0][0]:
                return
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(open_balls, (-bounds[child], child))
                continue
            first, last = self.cuts[node - self.first_leaf], self.cuts[node - self.first_leaf + 1]
            start, end = self.offsets[first], self.offsets[last]
            scores = np.add.reduceat(weights[self.terms[start:end]] * self.values[start:end], self.offsets[first:last] - start)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                found = (int(scores[i]), -int(self.ids[first + i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _group_width(terms: int) -> int:
    return -(-terms // RADII)


def _halved(offsets: np.ndarray, terms: np.ndarray, scaled: np.ndarray, size: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the documents and the cuts between leaves, from halving every part between two that share least."""
    order, cuts = np.arange(len(offsets) - 1), np.array([0, len(offsets) - 1])
    norms = np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))
    scaled = scaled / np.repeat(np.maximum(norms, 1e-300), np.diff(offsets))

    def products(rows: np.ndarray, with_row: int) -> np.ndarray:
        dense = np.zeros(size)
        own = slice(offsets[with_row], offsets[with_row + 1])
        dense[terms[own]] = scaled[own]
        lengths = offsets[rows + 1] - offsets[rows]
        starts = np.cumsum(lengths) - lengths
        places = np.repeat(offsets[rows] - starts, lengths) + np.arange(lengths.sum())
        return np.add.reduceat(dense[terms[places]] * scaled[places], starts)

    for _ in range(depth):
        for first, last in zip(cuts[:-1], cuts[1:]):
            rows = order[first:last]
            one = rows[np.argmin(products(rows, rows[0]))]
            to_one = products(rows, one)
            other = rows[np.argmin(to_one)]
            order[first:last] = rows[np.argsort(to_one - products(rows, other), kind="stable")]
        cuts = np.sort(np.concatenate([cuts, (cuts[:-1] + cuts[1:]) // 2]))
    return order, cuts


def _best_documents(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every query, given by its terms' numbers."""
    root_weights = np.sqrt(weights)

    def tree_of(parts: list[pa.RecordBatch]) -> BallTree:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, lengths, lists, counts = (c.chunk(0) for c in table.columns)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        tf = counts.flatten().to_numpy().astype(np.int64)
        mean_share = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths.to_numpy() * documents // terms
        values = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(mean_share, np.diff(offsets)))
        return BallTree(ids.to_numpy(), offsets, lists.flatten().to_numpy(), values, root_weights)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]

        def search(parts: list[pa.RecordBatch]) -> None:
            tree, own = tree_of(parts), np.zeros(len(weights), np.int64)
            for query, found in zip(queries, best):
                own[query] = weights[query]
                tree.search(found, k, query, own, root_weights)
                own[query] = 0

        parts, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), TREE_DOCUMENTS):
                parts.append(batch.slice(at, TREE_DOCUMENTS))
                rows += len(parts[-1])
                if rows >= TREE_DOCUMENTS:
                    search(parts)
                    parts, rows = [], 0
        if rows:
            search(parts)
        found = [(i, -doc, score) for i, heap in enumerate(best) for score, doc in heap]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])

    return counted.filter(F.size("terms") > 0).mapInArrow(searched, FOUND)


def ranked_documents(
    docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
    query_id: str = "item_id", query_text: str = "text", k: int = BEST,
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: its id, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters and digits, with all characters beyond ASCII among
    them. A term that ``df`` of ``N`` documents hold has the weight
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, and repeats within a
    document count less and less, the more so in a long one.

    Null and empty texts have no terms and are never found. Equal scores go by
    the smaller id, a null id first. Rows that repeat a document id are documents
    of their own; a query id that repeats is one query with its smallest text.
    Queries are searched in blocks, each in one pass over the documents.
    """
    asked = queries.groupBy(F.col(query_id).alias("query_id")).agg(F.min(query_text).alias("text"))
    n, size = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / QUERIES_AT_ONCE), math.ceil(size / QUERY_BYTES_AT_ONCE))
    found = [
        _ranked_block(docs, asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == i), doc_id, text, k).withColumnRenamed("query_id", query_id)
        for i in range(blocks)
    ]
    return reduce(DataFrame.unionByName, found)


def _numbered_terms(texts: list[set[bytes]]) -> dict[bytes, int]:
    """A number for each term, in order of a chain of queries in which each follows the one it shares most terms with."""
    places = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    holds = np.zeros((len(texts), len(places)), np.float32)
    for row, terms in zip(holds, texts):
        row[[places[t] for t in terms]] = 1
    shared, left, at = holds @ holds.T, np.ones(len(texts), bool), 0
    numbers: dict[bytes, int] = {}
    for _ in texts:
        for term in sorted(texts[at]):
            numbers.setdefault(term, len(numbers))
        left[at] = False
        at = int(np.argmax(np.where(left, shared[at], -1)))
    return numbers


def _ranked_block(docs: DataFrame, block: DataFrame, doc_id: str, text: str, k: int) -> DataFrame:
    asked = block.collect()  # QUERIES_AT_ONCE rows, about
    texts = [{t for part in split_terms((r.text or "").encode()) for t in part} for r in asked]
    vocabulary = _numbered_terms(texts)
    counted = checkpointed(count_terms(docs, doc_id, text, vocabulary))
    documents, terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(documents_with(counted).collect())  # one row per term of this block's queries
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    queries = [np.array(sorted(vocabulary[t] for t in terms_of), np.int64) for terms_of in texts]
    found = best_rows(_best_documents(counted, queries, weights, documents, terms, k), ["query"], [F.desc("score"), F.asc("doc_id")], k)
    ids = docs.sparkSession.createDataFrame([(i, r.query_id) for i, r in enumerate(asked)], f"query int, query_id {block.schema['query_id'].dataType.simpleString()}")
    return found.join(F.broadcast(ids), "query").select("query_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_documents(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), read_corpus(spark, tables_dir, "benchmark", "item_id", "text"))
