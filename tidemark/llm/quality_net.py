"""A small convolutional network over bytes that tells good documents from junk.

A text is cut into chunks that overlap by half and cover all of it. Filters
look at a few neighbouring bytes each; a chunk is described by every filter's
largest response in it. A hidden layer turns that into findings, of which the
largest over all chunks make up the document's probability. Everything is
numpy: a filter is a table of weights by byte for each of its places, so a
response is a sum of table rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.fitting import Adam
from tidemark.llm.samples import held_out, labelled_texts
from tidemark.llm.tables import read_corpus

ship_by_value(sys.modules[__name__])

FILTERS, WIDTH, HIDDEN = 16, 5, 12
#: Half a chunk; chunks start at every multiple of it.
HALF = 128
#: The network learns from up to so many texts of either label, and so much of each.
SAMPLE_ROWS = 800
SAMPLE_CHARACTERS = 3000
EPOCHS, BATCH, RATE = 8, 32, 0.01
#: Half chunks that are looked at together, so that a long text takes no more memory.
BLOCK = 512


@dataclass
class Net:
    """``filters`` by place, byte and filter; then the weights and biases of the two layers."""

    filters: np.ndarray
    to_hidden: np.ndarray
    hidden_bias: np.ndarray
    to_score: np.ndarray
    score_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.filters, self.to_hidden, self.hidden_bias, self.to_score, self.score_bias]


def new_net(seed: int = 0) -> Net:
    """A network with small random weights."""
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
    return Net(draw(0.3, WIDTH, 256, FILTERS), draw(0.3, FILTERS, HIDDEN), draw(0.1, HIDDEN), draw(0.3, HIDDEN), np.zeros(1, np.float32))


def half_chunks(text: bytes) -> np.ndarray:
    """Rows of ``HALF`` places and the bytes that filters see behind the last; the end is filled with line feeds.

    There are at least two rows, so that every text has a chunk.
    """
    n = max(2, -(-len(text) // HALF))
    padded = np.frombuffer(text.ljust(n * HALF + WIDTH - 1, b"\n"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, HALF + WIDTH - 1)[::HALF]


def _responses(net: Net, halves: np.ndarray) -> np.ndarray:
    found = net.filters[0][halves[:, :HALF]]
    for i in range(1, WIDTH):
        found += net.filters[i][halves[:, i : i + HALF]]
    return found


def probability(net: Net, text: bytes | None) -> float:
    """The network's probability for label 1, from the whole text."""
    halves = half_chunks(text or b"")
    largest = np.concatenate([_responses(net, halves[i : i + BLOCK]).max(axis=1) for i in range(0, len(halves), BLOCK)])
    chunks = np.maximum(np.maximum(largest[:-1], largest[1:]), 0)
    findings = np.maximum(chunks @ net.to_hidden + net.hidden_bias, 0).max(axis=0)
    return float(1 / (1 + np.exp(-np.clip(findings @ net.to_score + net.score_bias[0], -30, 30))))


def _gradients(net: Net, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss. Maxima pass them on to the place where they were found."""
    halves = np.concatenate(texts)
    responses = _responses(net, halves)
    place = responses.argmax(axis=1)
    largest = np.take_along_axis(responses, place[:, None], axis=1)[:, 0]
    grads = [np.zeros_like(a) for a in net.arrays()]
    ends = np.cumsum([len(t) for t in texts])
    for start, end, label in zip([0, *ends], ends, labels):
        own = largest[start:end]
        second = own[1:] > own[:-1]
        pooled = np.where(second, own[1:], own[:-1])
        chunks = np.maximum(pooled, 0)
        hidden = np.maximum(chunks @ net.to_hidden + net.hidden_bias, 0)
        best = hidden.argmax(axis=0)
        findings = hidden[best, np.arange(HIDDEN)]
        score = np.clip(findings @ net.to_score + net.score_bias[0], -30, 30)
        error = (1 / (1 + np.exp(-score)) - label) / len(texts)
        grads[3] += error * findings
        grads[4] += error
        to_findings = error * net.to_score * (findings > 0)
        grads[1] += chunks[best].T * to_findings
        grads[2] += to_findings
        to_chunks = (net.to_hidden * to_findings).T * (pooled[best] > 0)
        rows = start + best[:, None] + second[best]
        columns = np.broadcast_to(np.arange(FILTERS), rows.shape)
        places = place[rows, columns]
        for i in range(WIDTH):
            np.add.at(grads[0][i], (halves[rows, places + i], columns), to_chunks)
    return grads


def train(texts: list[bytes], labels: list[int], epochs: int = EPOCHS) -> Net:
    """Fit a network; both labels weigh the same if they have as many texts."""
    net, rng = new_net(), np.random.default_rng(1)
    halves, truth = [half_chunks(t) for t in texts], np.array(labels)
    adam = Adam(net.arrays())
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            picked = order[at : at + BATCH]
            adam.update(_gradients(net, [halves[j] for j in picked], truth[picked]), RATE * (1 - epoch / epochs))
    return net


def score_of(text: Column, net: Net) -> Column:
    """The network's probability for a text column; null counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([probability(net, t) for t in texts], dtype="float64")

    return score(text.cast("binary"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out third.

    ``score`` is the probability of a good document, also for empty and null
    texts, and ``predicted`` is 1 from a score of one half. Without labelled
    documents the network is untrained and scores mean nothing.
    """
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_corpus(spark, tables_dir, "labels", "doc_id", "quality").filter(~held_out(F.col("doc_id"), 3, 1))
    net = train(*labelled_texts(docs, labels, "quality", SAMPLE_ROWS, SAMPLE_CHARACTERS))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), score_of(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
