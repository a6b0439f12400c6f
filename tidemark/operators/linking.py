"""Group rows that are linked directly or through others."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import shared_dir
from tidemark.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

#: Nodes that a task links on its own before it passes them on.
LOCAL_NODES = 500_000


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every linked node: ``node`` and ``component``, the smallest node it can reach.

    Links are undirected; links with a null end and links of a node with
    itself are ignored, and nodes without a link to another have no row.

    Each task first joins the links that it has. Then every round turns each
    node's neighbourhood into a star around its smallest member, first towards larger neighbours and then towards smaller
    ones, so path lengths shrink by a constant factor. A round is two
    aggregates and two joins on the node, none of which collects a
    neighbourhood; its links are written to the checkpoint folder, so a lost
    executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    pairs = links.filter(a != b).select(a.alias("node"), b.alias("low"))
    stars = pairs.mapInArrow(_local_stars, pairs.schema)
    before = None
    while True:
        stars = _towards_smaller(_towards_larger(stars)).checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            members = stars.select("node", F.col("low").alias("component"))
            return members.unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from every node to the smallest node that it reaches by the links seen so far."""
    above: dict = {}

    def top(node):
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    def stars(schema: pa.Schema) -> pa.RecordBatch:
        found = [(n, low) for n in above if (low := top(n)) != n]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], schema.field(i).type) for i in (0, 1)], schema=schema)

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            above.setdefault(a, a)
            above.setdefault(b, b)
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        schema = batch.schema
        if len(above) > LOCAL_NODES:
            yield stars(schema)
            above.clear()
    if above:
        yield stars(schema)


def _with_lowest(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    return links.join(lowest, "node")


def _towards_larger(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    linked = _with_lowest(both).filter(F.col("low") > F.col("node"))
    return linked.select(F.col("low").alias("node"), F.least("node", "lowest").alias("low"))


def _towards_smaller(stars: DataFrame) -> DataFrame:
    linked = _with_lowest(stars)
    moved = linked.filter(F.col("low") != F.col("lowest")).select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return moved.unionByName(linked.select("node", F.col("lowest").alias("low"))).distinct()
