"""Quality rules whose limits depend on how a document's host does as a whole.

Every document gets a few counts. Too few words, or too many words in repeated
passages, reject it anywhere. Failures are then summed by host, and each
host's failure rates are shrunk towards the corpus with a beta prior fitted to
all hosts, so that a host with three documents is not judged like one with
three million. Documents of a host that mostly fails must keep to stricter
limits on symbols and copied lines than documents of the others.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import checkpointed, read_corpus, unused_name

ship_by_value(sys.modules[__name__])

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Limits:
    """``symbols``: symbols a word; ``copied_lines``: share of lines that repeat an earlier one."""

    symbols: float
    copied_lines: float


#: For documents of hosts that do well or are unknown, and of hosts that mostly fail.
USUAL, STRICT = Limits(0.25, 0.5), Limits(0.1, 0.3)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A host mostly fails if a shrunk failure rate is above this.
FAILING_RATE = 0.5
#: Host tables up to this many rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_HOSTS = 100_000


def repeat_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            inside[i : i + 3] = b"\1\1\1"
    return sum(inside)


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text; all zero for null.

    Words are separated by ASCII white space; only lines that hold a word count.
    """
    text = text or b""
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    code_points = len(text) - int(of_byte[0x80:0xC0].sum())
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        code_points - int(of_byte[9:14].sum() + of_byte[32]),
        int(of_byte[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeat_words(words),
        len(lines),
    )


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS), dtype="int64")


def counts_of(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column."""
    return _counts(text.cast("binary"))


def fails_anywhere(c: Column) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])


def _failures(c: Column, limits: Limits) -> dict[str, Column]:
    return {
        "short": c["n_words"] < MIN_WORDS,
        "repeated": 100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"],
        "symbols": c["n_symbols"] > limits.symbols * c["n_words"],
        "copied": c["n_dup_lines"] > limits.copied_lines * c["n_lines"],
    }


def host_verdicts(counted: DataFrame, host: str, counts: str) -> DataFrame:
    """One row per host that is not null: ``host``, ``failing`` and its shrunk rate for each rule.

    The prior of a rule has the mean of all documents and the variance between
    hosts that sampling does not explain. Without any such variance all hosts
    get the corpus's rate.
    """
    rules = _failures(F.col(counts), USUAL)
    hosts = checkpointed(
        counted.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), *(F.count_if(x).alias(r) for r, x in rules.items()))
    )
    mean = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), *((F.sum(r) / F.sum("n")).alias(r) for r in rules)).first()
    if not mean["hosts"]:
        return hosts.select("host", F.lit(False).alias("failing"), *(F.lit(0.0).alias(f"{r}_rate") for r in rules))
    spread = hosts.agg(*((F.sum(F.col("n") * (F.col(r) / F.col("n") - mean[r]) ** 2) / mean["n"]).alias(r) for r in rules)).first()
    rates = {}
    for r in rules:
        m = mean[r]
        between = spread[r] - m * (1 - m) * mean["hosts"] / mean["n"]
        weight = max(m * (1 - m) / between - 1, 0.0) if between > 0 else None
        rates[f"{r}_rate"] = F.lit(m) if weight is None else (F.col(r) + weight * m) / (F.col("n") + weight)
    return hosts.select("host", (F.greatest(*rates.values()) > FAILING_RATE).alias("failing"), *(x.alias(r) for r, x in rates.items()))


def judged(docs: DataFrame, host: str, counts: str, verdict: str) -> DataFrame:
    """``docs`` with a new boolean column ``verdict``: whether to keep the document.

    ``counts`` names a column made by ``counts_of``. Documents without a host,
    and all documents of a host that does not mostly fail, get the usual limits.
    """
    hosts = host_verdicts(docs, host, counts).select(F.col("host").alias("verdict_host"), F.col("failing").alias("verdict_failing"))
    if hosts.count() <= BROADCAST_HOSTS:
        hosts = F.broadcast(hosts)
    c, columns = F.col(counts), docs.columns
    fails = [
        F.when(F.coalesce("verdict_failing", F.lit(False)), strict).otherwise(usual)
        for usual, strict in zip(_failures(c, USUAL).values(), _failures(c, STRICT).values())
    ]
    keep = ~(fails[0] | fails[1] | fails[2] | fails[3])
    return docs.join(hosts, F.col(host) == F.col("verdict_host"), "left").select(*columns, keep.alias(verdict))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, with its source as the host.

    One row per row of ``documents``, repeated rows included. A null or empty
    text has no words and is rejected; a document without a source is judged by
    the usual limits.
    """
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "source", "text")
    counted = checkpointed(docs.select("doc_id", "source", counts_of(F.col("text")).alias("counts")))
    c = F.col("counts")
    return judged(counted, "source", "counts", "kept").select(
        "doc_id", *(c[x].alias(x) for x in COUNTS[:5]), fails_anywhere(c).alias("base_failed"), "kept"
    )


def kept_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with the columns they came with."""
    counts, verdict = unused_name(docs, "text_counts"), unused_name(docs, "text_kept")
    return judged(docs.withColumn(counts, counts_of(F.col(text))), host, counts, verdict).filter(F.col(verdict)).select(*docs.columns)
