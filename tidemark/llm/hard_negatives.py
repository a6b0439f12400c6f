"""Mine hard negatives: rows of another label that score a given share of a positive's score.

Vectors are whole numbers, so scores are exact. They are laid along a Hilbert
curve and packed into blocks, one row each of a Parquet table, with the lowest
and highest value of every dimension beside the vectors. Interval arithmetic on
these limits tells between which scores a block's rows must lie for an anchor.
So the limits alone, read without the vectors, say which blocks can hold a row
that belongs among an anchor's best, and only those are read for it.

The first search finds each anchor's positives and so the score windows, the
second one the negatives in these windows. Anchors meet blocks in tiles of
bounded size.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import best_rows, checkpointed, read_corpus

ship_by_value(sys.modules[__name__])

POSITIVES, NEGATIVES = 5, 10
#: Share of a positive's score that a negative's must have at least and at most, in percent.
LOWEST_SHARE, HIGHEST_SHARE = 30, 90
#: A component counts in steps of 1 / STEPS, rounded down.
STEPS = 256
#: Rows of a block, anchors of a tile (about), blocks that a tile reads at once and whose limits it weighs at once.
BLOCK_ROWS, TILE_ANCHORS, BLOCKS_READ, BLOCKS_WEIGHED = 256, 1024, 32, 4096
#: The curve runs through the first dimensions, cut into 2 ** CURVE_BITS parts each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
ANY_SCORE = (-(1 << 63), (1 << 63) - 1)
LIMITS = "block long, dimensions int, n int, lowest_label long, highest_label long, low array<long>, high array<long>"
BLOCK = f"{LIMITS}, ids array<long>, labels array<long>, vectors binary"
CHOSEN = "tile int, block long, wanted array<long>"
FOUND = "anchor_id long, window int, vec_id long, score long"


def curve_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of cells, given by one row of coordinates below ``2 ** bits`` each."""
    axes = [x.copy() for x in cells.astype(np.int64).T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            set_here = (axis >> bit & 1).astype(bool)
            swap = np.where(set_here, 0, (axes[0] ^ axis) & below)
            axis ^= swap
            axes[0] ^= np.where(set_here, below, swap)
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turned) >> bit & 1
    return place


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Rows that take part, with their vector in whole numbers and the order in which they are packed.

    Left out are rows without id, label or vector and those with a null or
    non-finite component. An id that repeats is one row, its smallest.
    """
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * STEPS))
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & fine)
    rows = rows.groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(F.min(F.struct(whole.alias("vector"), F.col(label).cast("long").alias("label"))).alias("row"))
    rows = rows.select("vec_id", "row.*", F.size("row.vector").alias("dimensions"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    step = F.greatest(length / F.sqrt(F.greatest("dimensions", F.lit(1))), F.lit(1.0)) / (1 << CURVE_BITS - 3)
    cells = F.transform(F.slice("vector", 1, CURVE_DIMENSIONS), lambda x: F.greatest(F.lit(0), F.least(F.lit((1 << CURVE_BITS) - 1), (x / step).cast("int") + (1 << CURVE_BITS - 1))))
    cells = F.concat(cells, F.array_repeat(F.lit(0), F.greatest(F.lit(0), CURVE_DIMENSIONS - F.col("dimensions"))))

    @F.pandas_udf("long")
    def along_curve(cells: pd.Series) -> pd.Series:
        return pd.Series(curve_position(np.stack(cells), CURVE_BITS) if len(cells) else [], dtype=np.int64)

    return rows.withColumn("place", along_curve(cells))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive rows with as many dimensions, and their limits."""
    block = TaskContext.get().partitionId() << 40
    for batch in batches:
        ids, labels, lists = (batch.column(name) for name in ("vec_id", "label", "vector"))
        ids, labels, sizes = ids.to_numpy(), labels.to_numpy(), lists.value_lengths().to_numpy()
        values, starts = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
        rows, first = [], 0
        for last in [*(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]:
            for start in range(first, last, BLOCK_ROWS):
                end = min(start + BLOCK_ROWS, last)
                own = values[starts[start] : starts[end]].reshape(end - start, sizes[start])
                of = labels[start:end]
                rows.append((block, sizes[start], end - start, of.min(), of.max(), own.min(axis=0), own.max(axis=0), ids[start:end], of, own.astype("<i8").tobytes()))
                block += 1
            first = last
        if rows:
            names = [x.split()[0] for x in BLOCK.split(", ")]
            longs = pa.list_(pa.int64())
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, longs, longs, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def write_blocks(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``whole_vectors`` as blocks in order of label and curve, and read the table."""
    order = ("dimensions", "label", "place", "vec_id")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_packed, BLOCK).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in double precision where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def score_limits(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each anchor with a vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _products(up, low) + _products(down, high), _products(up, high) + _products(down, low)


def needed_blocks(least: np.ndarray, most: np.ndarray, sizes: np.ndarray, sure: np.ndarray, can: np.ndarray, window: tuple[int, int], k: int) -> np.ndarray:
    """Which blocks can hold one of an anchor's ``k`` best rows with a score in a window.

    ``sure`` blocks have only rows that may be found, of the others that
    ``can`` have some. Sure blocks within the window promise a score that the
    last of the best has at least.
    """
    can = can & (most >= window[0]) & (least <= window[1])
    inside = np.flatnonzero(sure & (least >= window[0]) & (most <= window[1]))
    inside = inside[np.argsort(-least[inside], kind="stable")]
    enough = np.searchsorted(np.cumsum(sizes[inside]), k)
    return can & (most >= least[inside[enough]]) if enough < len(inside) else can


def _search(blocks: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the anchor's label, or of all others, for each of its score ``windows``."""
    n_blocks, tiles = blocks.count(), anchors.agg(F.coalesce(F.max("tile"), F.lit(0))).first()[0] + 1

    def together(table: DataFrame, at_once: int) -> DataFrame:
        return table.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(math.ceil(n_blocks / at_once) or 1)).cast("int"))

    def beside(at_once: int) -> DataFrame:
        return anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((math.ceil(n_blocks / at_once) or 1) - 1))))

    def choose(key: tuple, limits: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        if not len(limits) or not len(anchors):
            return pd.DataFrame({"tile": [], "block": [], "wanted": []}, dtype=object)
        least, most = score_limits(*(np.stack(x) for x in (anchors["vector"], limits["low"], limits["high"])))
        lowest, highest, sizes = (limits[c].to_numpy() for c in ("lowest_label", "highest_label", "n"))
        wanted = np.zeros(least.shape, bool)
        for i, (label, windows) in enumerate(zip(anchors["label"], anchors["windows"])):
            only = (lowest == label) & (highest == label)
            within = (lowest <= label) & (label <= highest)
            sure, can = (only, within) if same_label else (~within, ~only)
            for window in windows:
                # the anchor itself may be one of the rows of its label
                wanted[i] |= needed_blocks(least[i], most[i], sizes, sure, can, window, k + same_label)
        ids, read = anchors["vec_id"].to_numpy(), np.flatnonzero(wanted.any(axis=0))
        wanted = pd.Series([ids[wanted[:, b]] for b in read], dtype=object)
        return pd.DataFrame({"tile": key[1], "block": limits["block"].to_numpy()[read], "wanted": wanted})

    every_tile = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    limits = together(blocks.select(*(x.split()[0] for x in LIMITS.split(", "))), BLOCKS_WEIGHED).withColumn("tile", every_tile)
    keys = ("dimensions", "tile", "part")
    chosen = limits.groupBy(*keys).cogroup(beside(BLOCKS_WEIGHED).groupBy(*keys)).applyInPandas(choose, CHOSEN)

    def read(key: tuple, blocks: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        if not len(blocks) or not len(anchors):
            return pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})
        vectors = np.concatenate([np.frombuffer(v, "<i8").reshape(n, key[0]) for v, n in zip(blocks["vectors"], blocks["n"])])
        ids, labels = (np.concatenate(blocks[c].to_numpy()) for c in ("ids", "labels"))
        block_of = np.repeat(np.arange(len(blocks)), blocks["n"])
        wanted = np.array([np.isin(anchors["vec_id"], w) for w in blocks["wanted"]])
        found = [(np.empty(0, np.int64),) * 4]
        for i, (anchor, label, vector, windows) in enumerate(zip(anchors["vec_id"], anchors["label"], anchors["vector"], anchors["windows"])):
            rows = np.flatnonzero(wanted[block_of, i] & ((labels == label) == same_label) & (ids != anchor))
            scores = _products(np.asarray(vector)[None], vectors[rows])[0]
            for number, (low, high) in enumerate(windows):
                fit = np.flatnonzero((scores >= low) & (scores <= high))
                if len(fit) > k:
                    fit = fit[scores[fit] >= np.partition(scores[fit], -k)[-k]]
                fit = fit[np.lexsort((ids[rows[fit]], -scores[fit]))][:k]
                found.append((np.full(len(fit), anchor), np.full(len(fit), number), ids[rows[fit]], scores[fit]))
        return pd.DataFrame(dict(zip(("anchor_id", "window", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    to_read = together(blocks.join(chosen, "block"), BLOCKS_READ).select(*keys, "n", "ids", "labels", "vectors", "wanted")
    found = to_read.groupBy(*keys).cogroup(beside(BLOCKS_READ).groupBy(*keys)).applyInPandas(read, FOUND)
    return best_rows(found, ["anchor_id", "window"], [F.desc("score"), F.asc("vec_id")], k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    lowest_share: int = LOWEST_SHARE, highest_share: int = HIGHEST_SHARE,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a share of the positive's score.

    ``rows`` is from ``whole_vectors``, ``anchors`` some of them. An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores. Negatives score from ``lowest_share`` to ``highest_share`` percent
    of the positive; the ``negatives`` highest count. Equal scores go by the
    smaller id. Only vectors of the same length are compared. A positive with
    a negative score has no such rows. Scores must fit in 64 bits.
    """
    spark = rows.sparkSession
    rows = checkpointed(rows)
    blocks = write_blocks(rows, new_run_dir(spark, "vector_blocks"))
    tiles = max(1, math.ceil(anchors.count() / TILE_ANCHORS))
    any_score = F.array(F.array(*(F.lit(x) for x in ANY_SCORE)))
    asked = anchors.repartitionByRange(tiles, "label", "place", "vec_id").withColumn("tile", F.spark_partition_id()).drop("place")
    asked = checkpointed(asked.withColumn("windows", any_score))
    best = checkpointed(_search(blocks, asked, True, positives).filter("score >= 0"))

    window = F.array(F.expr(f"({lowest_share} * score + 99) div 100"), F.expr(f"{highest_share} * score div 100"))
    ranked = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", window.alias("window")))).alias("ranked"))
    asked = checkpointed(asked.drop("windows").join(ranked, "vec_id").withColumn("windows", F.col("ranked.window")).drop("ranked"))
    found = _search(blocks, asked, False, negatives)
    of = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector counts under the next label."""
    vectors = read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = checkpointed(whole_vectors(vectors.withColumn("label", moved)))
    return hard_negatives(rows, rows.filter(F.col("vec_id") % 100 == 0))
