"""Extract the main text of web pages with a recurrent network over their blocks.

Each block is described by hashed names on its element path, its hashed words
and a few measures. A long short-term memory reads a page's blocks forwards,
another backwards, and from both states and its own features a block is judged
to belong to the article or not, so what comes before and after it counts too.
The network is plain numpy and learns from made-up pages, since their articles
are known.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.fitting import Adam
from tidemark.llm.page_blocks import Block, page_blocks
from tidemark.llm.page_layouts import Layouts
from tidemark.llm.tables import read_corpus

ship_by_value(sys.modules[__name__])

PATH_BUCKETS, WORD_BUCKETS, MEASURES = 512, 256, 5
INPUTS, FEATURES, STATE = PATH_BUCKETS + WORD_BUCKETS + MEASURES, 32, 20
TRAINING_PAGES, EPOCHS, BATCH, RATE = 4000, 8, 32, 0.01
#: Blocks, padding included, that go through the network together.
PADDED_BLOCKS = 16_384
#: Blocks whose inputs are laid out at once.
INPUT_BLOCKS = 1024

#: Weights from inputs to features; of each direction the weights of features and state, and biases; then the
#: weights and bias of the judgement.
Weights = list[np.ndarray]


class _Places(dict):
    """Where the network's input has a word, by word; forgets all when it has grown."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = place = PATH_BUCKETS + zlib.crc32(word.encode("utf-8", "replace")) % WORD_BUCKETS
        return place


_places = _Places()


def block_vector(block: Block) -> np.ndarray:
    """The network's input for one block."""
    x = np.zeros(INPUTS, np.float32)
    for name in block.path:
        x[zlib.crc32(name.encode()) % PATH_BUCKETS] = 1
    words = block.text.lower().split()
    counts = np.bincount([_places[w] for w in words], minlength=INPUTS - MEASURES)
    # a few words say less about their block than many do
    x[:-MEASURES] += counts / np.float32(math.sqrt(counts @ counts + 4))
    ends = sum(block.text.count(c) for c in ".,;:!?")
    # longer blocks, paths and rows of marks than the made-up pages have say no more than theirs
    x[-MEASURES:] = math.log1p(min(len(words), 120)) / 3, block.linked, min(ends / len(words), 0.2), min(len(block.path), 8) / 10, 1
    return x


def new_weights(seed: int = 0) -> Weights:
    """Small random weights."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / math.sqrt(shape[0])).astype(np.float32)
    way = lambda: [draw(FEATURES, 4 * STATE), draw(STATE, 4 * STATE), np.repeat([0, 1, 0, 0], STATE).astype(np.float32)]
    return [draw(INPUTS, FEATURES) * 5, *way(), *way(), draw(2 * STATE + FEATURES), np.zeros(1, np.float32)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, w: Weights, learns: bool = False) -> tuple[np.ndarray, list[tuple]]:
    """The states after each block, for pages by blocks by features, and if it learns what the way back needs."""
    state = cell = np.zeros((len(x), STATE), np.float32)
    states, steps, from_input = np.zeros((*x.shape[:2], STATE), np.float32), [], x @ w[0] + w[2]
    for t in range(x.shape[1]):
        gates = from_input[:, t] + state @ w[1]
        take, keep, show = np.split(_sigmoid(gates[:, : 3 * STATE]), 3, axis=1)
        new = np.tanh(gates[:, 3 * STATE :])
        before, cell = cell, keep * cell + take * new
        shown = np.tanh(cell)
        if learns:
            steps.append((state, before, take, keep, show, new, shown))
        states[:, t] = state = show * shown
    return states, steps


def _weights_of(x: np.ndarray, to_outputs: np.ndarray) -> np.ndarray:
    """Gradient of the weights between two layers, summed over all blocks of all pages."""
    return x.reshape(-1, x.shape[2]).T @ to_outputs.reshape(-1, to_outputs.shape[2])


def _read_back(x: np.ndarray, w: Weights, steps: list[tuple], to_states: np.ndarray) -> tuple[np.ndarray, Weights]:
    """Gradients of one direction's features and weights from those of its states."""
    to_gates = np.zeros((*x.shape[:2], 4 * STATE), np.float32)
    to_state = to_cell = np.zeros((len(x), STATE), np.float32)
    to_recurrent = np.zeros_like(w[1])
    for t in range(x.shape[1] - 1, -1, -1):
        state, before, take, keep, show, new, shown = steps[t]
        to_state = to_state + to_states[:, t]
        to_cell = to_cell + to_state * show * (1 - shown**2)
        to_gates[:, t] = np.concatenate([
            to_cell * new * take * (1 - take), to_cell * before * keep * (1 - keep),
            to_state * shown * show * (1 - show), to_cell * take * (1 - new**2),
        ], axis=1)
        to_recurrent += state.T @ to_gates[:, t]
        to_state, to_cell = to_gates[:, t] @ w[1].T, to_cell * keep
    return to_gates @ w[0].T, [_weights_of(x, to_gates), to_recurrent, to_gates.sum(axis=(0, 1))]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages filled up to the same number of blocks, the mask of real blocks, and each page's blocks in reverse."""
    lengths = np.array([len(p) for p in pages])
    places = np.arange(lengths.max())
    x = np.zeros((len(pages), len(places), pages[0].shape[1]), np.float32)
    for row, page in zip(x, pages):
        row[: len(page)] = page
    real = places < lengths[:, None]
    return x, real, np.where(real, lengths[:, None] - 1 - places, places)


def _turned(x: np.ndarray, back: np.ndarray) -> np.ndarray:
    return np.take_along_axis(x, back[:, :, None], axis=1)


def block_features(weights: Weights, blocks: list[Block]) -> np.ndarray:
    """The features of a page's blocks, from a few inputs at a time since those are many times larger."""
    parts = (blocks[i : i + INPUT_BLOCKS] for i in range(0, len(blocks), INPUT_BLOCKS))
    return np.concatenate([np.tanh(np.array([block_vector(b) for b in part]) @ weights[0]) for part in parts])


def judge(weights: Weights, pages: list[list[Block]]) -> list[np.ndarray]:
    """For every page the probability of each block to belong to the article."""
    features, real, back = _padded([block_features(weights, blocks) for blocks in pages])
    ahead, behind = _read(features, weights[1:4])[0], _turned(_read(_turned(features, back), weights[4:7])[0], back)
    found = _sigmoid(np.concatenate([ahead, behind, features], axis=2) @ weights[7] + weights[8])
    return [row[mask] for row, mask in zip(found, real)]


def _gradients(weights: Weights, pages: list[np.ndarray], truth: list[np.ndarray]) -> Weights:
    x, real, back = _padded(pages)
    features = np.tanh(x @ weights[0])
    turned = _turned(features, back)
    ahead, steps = _read(features, weights[1:4], learns=True)
    behind, steps_behind = _read(turned, weights[4:7], learns=True)
    both = np.concatenate([ahead, _turned(behind, back), features], axis=2)
    wanted = np.zeros(real.shape, np.float32)
    wanted[real] = np.concatenate(truth)
    error = (_sigmoid(both @ weights[7] + weights[8]) - wanted) * real / np.float32(real.sum())
    to_both = error[:, :, None] * weights[7]
    to_ahead, of_ahead = _read_back(features, weights[1:4], steps, to_both[:, :, :STATE])
    to_behind, of_behind = _read_back(turned, weights[4:7], steps_behind, _turned(to_both[:, :, STATE : 2 * STATE], back))
    to_features = (to_ahead + _turned(to_behind, back) + to_both[:, :, 2 * STATE :]) * (1 - features**2)
    return [_weights_of(x, to_features), *of_ahead, *of_behind, _weights_of(both, error[:, :, None])[:, 0], error.sum(keepdims=True)[0]]


@lru_cache(maxsize=1)
def trained_weights(pages: int = TRAINING_PAGES, epochs: int = EPOCHS) -> Weights:
    """Weights learned from made-up pages; always the same."""
    layouts, rng, weights = Layouts(0), np.random.default_rng(0), new_weights()
    blocks = [b for b in (page_blocks(layouts.page()) for _ in range(pages)) if b]
    inputs = [np.array([block_vector(b) for b in page]) for page in blocks]
    truth = [np.array([b.marked for b in page], np.float32) for page in blocks]
    adam = Adam(weights)
    for epoch in range(epochs):
        # pages of about the same length go together, in an order that changes
        order = sorted(range(len(inputs)), key=lambda i: len(inputs[i]) + 4 * rng.random())
        for at in rng.permutation(range(0, len(order), BATCH)):
            picked = order[at : at + BATCH]
            adam.update(_gradients(weights, [inputs[i] for i in picked], [truth[i] for i in picked]), RATE * (1 - epoch / epochs))
    return weights


def main_texts(weights: Weights, htmls: list[str | None]) -> list[str]:
    """The article of each page, a line for each block; empty for pages without one."""
    pages = [page_blocks(h or "") for h in htmls]
    texts, batch = [""] * len(pages), []
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    for i in [*order, None]:
        if batch and (i is None or (len(batch) + 1) * len(pages[i]) > PADDED_BLOCKS):
            for j, found in zip(batch, judge(weights, [pages[j] for j in batch])):
                texts[j] = "\n".join(b.text for b, p in zip(pages[j], found) if p >= 0.5)
            batch = []
        batch.append(i)
    return texts


def main_text_of(html: Column, weights: Weights) -> Column:
    """The article in an HTML column; null counts as empty."""

    @F.pandas_udf(StringType())
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            found = []
            for i in range(0, len(htmls), 500):
                found += main_texts(weights, htmls.iloc[i : i + 500].tolist())
            yield pd.Series(found, dtype="object")

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every row of ``pages``, repeated rows included."""
    pages = read_corpus(spark, tables_dir, "pages", "page_id", "url", "html")
    found = pages.select("page_id", "url", main_text_of(F.col("html"), trained_weights()).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
