"""Mix a corpus to target domain weights when a document can belong to several domains.

A classifier learns the domains from a bounded sample of labelled rows and
gives every document a posterior over them, also where the label is missing.
Nonnegative rates, the expected number of times a document is used, are then
fitted by projected gradient descent, so that the tokens expected from every
domain match the targets in the least squares sense.

The classifier gives about 1 % of every text to wrong domains, which would bury
a rare domain. A document therefore belongs to a rare domain wholly or not at
all: by its label or, if it has none, by a posterior over one half. Rare
domains get exact totals of their own, however few documents they have.

One step changes a document's rate by the inner product of its posterior with
the relative errors of the domains. Errors are weighted by one over the
domain's tokens, which makes 1 a safe step length: the matrix of the problem
is then similar to one whose rows sum to 1. Only the errors, one number for
each domain, come back to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.tables import checkpointed, read_corpus, unused_name

ship_by_value(sys.modules[__name__])

#: Labelled rows that a domain gives to the classifier, about, and the text it reads of each.
SAMPLE_ROWS = 400
SAMPLE_CHARACTERS = 4000
#: Rows that the classifier reads of all domains together, about, if that leaves each LEAST_ROWS.
ALL_SAMPLE_ROWS = 16000
#: Labelled rows from which the classifier learns a domain, also a rare one; it learns the largest MOST_LEARNED.
LEAST_ROWS = 20
MOST_LEARNED = 1000
#: Domains with fewer labelled rows than this share of all are rare.
SMALLEST_SHARE = 0.001
BUCKETS = 4096
#: Default targets: found shares to this power, which lifts small domains.
SMOOTHING = 0.7
TOLERANCE = 1e-3
MAX_STEPS = 60


def byte_pairs(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed pairs of neighbouring bytes; all zero for texts under two bytes."""
    codes = np.frombuffer(text or b"", np.uint8).astype(np.uint16)
    if len(codes) < 2:
        return np.zeros(BUCKETS, np.float32)
    pairs = (codes[:-1] * np.uint16(251) + codes[1:] * np.uint16(4099)) % np.uint16(BUCKETS)
    return np.sqrt(np.bincount(pairs, minlength=BUCKETS) / len(pairs)).astype(np.float32)


def fit_domains(texts: list[bytes], domains: np.ndarray, n_domains: int, steps: int = 100) -> np.ndarray:
    """Weights of a softmax regression on byte pairs, with one more row for the bias."""
    x = np.array([np.append(byte_pairs(t), np.float32(1)) for t in texts])
    truth = np.eye(n_domains, dtype=np.float32)[domains]
    truth_share = truth / truth.sum(axis=0)  # every domain weighs the same
    weights = np.zeros((BUCKETS + 1, n_domains), np.float32)
    for _ in range(steps):
        found = _softmax(x @ weights)
        weights -= 8 * (x.T @ (found * truth_share.sum(axis=1, keepdims=True) - truth_share) / n_domains + 1e-4 * weights)
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def learned_domains(labelled: DataFrame, domain: str, text: str, doc_id: str) -> tuple[list[str], np.ndarray | None]:
    """The domains and the weights of their classifier, from labelled rows spread over the table by their id."""
    known = labelled.filter(F.col(domain).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(domain).count().orderBy(F.desc("count"), domain).limit(MOST_LEARNED).collect()}
    names = sorted(d for d, n in sizes.items() if n >= min(LEAST_ROWS, SMALLEST_SHARE * sum(sizes.values())))
    if not names:
        return [], None
    each = max(LEAST_ROWS, min(SAMPLE_ROWS, ALL_SAMPLE_ROWS // len(names)))
    chance = F.lit(0)
    for name in names:
        chance = F.when(F.col(domain) == name, int(min(1.0, each / sizes[name]) * (1 << 30))).otherwise(chance)
    picked = known.filter(F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) <= chance)
    rows = picked.select(domain, F.substring(text, 1, SAMPLE_CHARACTERS)).limit(2 * each * len(names)).collect()
    names = sorted({r[0] for r in rows})
    return names, fit_domains([r[1].encode() for r in rows], np.array([names.index(r[0]) for r in rows]), len(names))


def posteriors_of(text: Column, weights: np.ndarray | None, n_domains: int) -> Column:
    """A struct of the text's ``tokens`` (words) and its probability ``p0``, ``p1``, ... for each domain."""
    names = [f"p{i}" for i in range(n_domains)]

    @F.pandas_udf(StructType([StructField("tokens", LongType()), *(StructField(n, DoubleType()) for n in names)]))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores = np.zeros((len(texts), n_domains))
            for i, t in enumerate(texts):
                if n_domains:
                    scores[i] = byte_pairs(t) @ weights[:-1] + weights[-1]
            found = pd.DataFrame(_softmax(scores) if scores.size else scores, columns=names)
            found.insert(0, "tokens", np.array([len((t or b"").split()) for t in texts], np.int64))
            yield found

    return of(text.cast("binary"))


def with_domains(docs: DataFrame, posterior: str, rare: str, domain: str, text: str, doc_id: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with each document's ``rare`` domain, or else its ``posterior`` over the common ones, and the names of those."""
    names, weights = learned_domains(docs, domain, text, doc_id)
    label, full = F.col(domain), unused_name(docs, "mix_full")
    groups = docs.filter(label.isNotNull()).groupBy(F.when(label.isin(names), label).alias("name")).count().collect()
    sizes = {r[0]: r[1] for r in groups}
    common = [n for n in names if sizes.get(n, 0) >= SMALLEST_SHARE * sum(sizes.values())]
    p = {n: F.col(full)[f"p{i}"] for i, n in enumerate(names)}
    likely = [F.when(p[n] > 0.5, F.lit(n)) for n in names if n not in common]
    found = F.when(label.isNull(), F.coalesce(*likely, F.lit(None).cast("string"))).when(~label.isin(common), label)
    # The little that is added keeps the sum above zero where a labelled text looks like a rare domain only.
    parts = [p[n] + 1e-9 for n in common] if likely else [p[n] for n in common]
    whole = sum(parts, F.lit(0.0)) if likely else F.lit(1.0)
    shares = [F.when(F.col(rare).isNull(), x / whole).otherwise(0.0).alias(f"p{i}") for i, x in enumerate(parts)]
    scored = docs.withColumn(full, posteriors_of(F.col(text), weights, len(names))).withColumn(rare, found)
    return scored.withColumn(posterior, F.struct(F.col(full)["tokens"].alias("tokens"), *shares)).drop(full), common


def default_targets(tokens: np.ndarray | Column, largest: float) -> np.ndarray | Column:
    """Tokens in smoothed shares, so many that the ``largest`` domain keeps what it has and no other has fewer than now."""
    return tokens**SMOOTHING * largest ** (1 - SMOOTHING)


def domain_tokens(scored: DataFrame, posterior: str, n_domains: int, rate: Column | float = 1.0) -> np.ndarray:
    """The tokens expected from each domain if documents are used at a rate."""
    used = scored.select(posterior, (F.lit(rate) * F.col(posterior)["tokens"]).alias("_used"))
    return np.array([s or 0.0 for s in used.agg(*(F.sum(F.col("_used") * F.col(posterior)[f"p{i}"]) for i in range(n_domains))).first()])


def rate_after(steps: list[np.ndarray], p: list[Column], least: float) -> Column:
    """The rate of a row with the posterior ``p`` after all ``steps``, as an expression that Spark compiles once for any number of them."""
    if not steps:
        return F.lit(1.0)
    # as one text each, a step with many domains is still a single constant
    factors = F.array(*(F.split(F.lit(" ".join(repr(float(x)) for x in step)), " ").cast("array<double>") for step in steps))
    return F.aggregate(factors, F.lit(1.0), lambda rate, step: F.greatest(F.lit(least), sum((x * step[i] for i, x in enumerate(p)), rate)))


def fit_rates(scored: DataFrame, posterior: str, n_domains: int, targets: np.ndarray | None = None, least: float = 0.0) -> Column:
    """The rate of a row as an expression over its ``posterior`` struct.

    ``targets`` are tokens for each domain, by default those of
    ``default_targets``; no rate is under ``least``. If some domain has no
    tokens at all, no rates can reach the targets and every rate is 1.
    """
    p = [F.col(posterior)[f"p{i}"] for i in range(n_domains)]
    steps: list[np.ndarray] = []
    now = present = domain_tokens(scored, posterior, n_domains) if n_domains else np.zeros(1)
    if not present.all():
        return F.lit(1.0)
    wanted = default_targets(present, present.max()) if targets is None else targets
    for _ in range(MAX_STEPS):
        if np.abs(wanted - now).max() <= TOLERANCE * wanted.sum():
            break
        steps.append((wanted - now) / present)
        now = domain_tokens(scored, posterior, n_domains, rate_after(steps, p, least))
    return rate_after(steps, p, least)


def with_rates(
    docs: DataFrame, rate: str, scored: DataFrame, posterior: str, rare: str, common: list[str], doc_id: str,
    shares: Mapping[str, float] | None = None, least: float = 0.0,
) -> DataFrame:
    """``docs`` with the fitted ``rate`` of each row.

    ``docs`` and ``scored`` have the columns of ``with_domains``; totals are
    taken from ``scored``. ``shares`` are the wanted shares of all words by
    domain, and a domain that is not named gets none. A wanted domain
    without any words is an error, as no rates can reach its share.
    """
    words = F.col(posterior)["tokens"]
    totals = scored.filter(F.col(rare).isNotNull()).groupBy(F.col(rare).alias("name")).agg(F.sum(words).alias("words")).filter("words > 0")
    present = domain_tokens(scored, posterior, len(common)) if common else np.zeros(0)
    most_rare = totals.agg(F.max("words")).first()[0]
    if shares is None:
        largest = float(max([*present, most_rare or 0]))
        targets, wanted = default_targets(present, largest), default_targets(F.col("words"), largest)
    else:
        asked = {n: s for n, s in shares.items() if s > 0}
        found = {n for n, t in zip(common, present) if t} | {r[0] for r in totals.filter(F.col("name").isin(list(asked))).collect()}
        if not asked or asked.keys() - found:
            raise ValueError(f"No words in the wanted domains {sorted(asked.keys() - found)}")
        unit = (scored.agg(F.sum(words)).first()[0] or 0) / sum(asked.values())
        targets, wanted = np.array([asked.get(n, 0.0) * unit for n in common]), F.lit(0.0)
        for name in asked.keys() - set(common):
            wanted = F.when(F.col("name") == name, asked[name] * unit).otherwise(wanted)
    fitted = fit_rates(scored, posterior, len(common), targets, least)
    if most_rare is None:
        return docs.withColumn(rate, fitted)
    name, spread, own = (unused_name(docs, n) for n in ("rare_name", "rare_spread", "rare_rate"))
    rates = totals.select(F.col("name").alias(name), F.xxhash64("name").alias(spread), F.greatest(F.lit(least), wanted / F.col("words")).alias(own))
    # Rows of common domains have no partner; by their ids they spread over all tasks of the join.
    dealt = F.when(F.col(rare).isNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(rare))
    joined = docs.join(rates, (F.col(rare) == F.col(name)) & (dealt == F.col(spread)), "left")
    return joined.withColumn(rate, F.coalesce(own, fitted)).drop(name, spread, own)


def copies_of(rate: Column, doc_id: str) -> Column:
    """A whole number of uses whose expectation is the rate; the same for the same id."""
    chance = (F.pmod(F.xxhash64(F.lit("mix"), F.col(doc_id)), F.lit(1 << 30)) + 1) / float(1 << 30)
    return F.floor(rate + 1 - chance)


def document_rates(spark: SparkSession, tables_dir: str, shares: Mapping[str, float] | None = None) -> DataFrame:
    """Every document's words, posterior by language, fitted rate and number of uses.

    ``shares`` are the wanted shares of all words by language; by default small
    languages are lifted. A null or empty text has no words and a rate by the
    classifier's bias; without any labelled row there is no posterior and every rate is 1.
    """
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "lang", "text")
    scored, common = with_domains(docs, "posterior", "rare", "lang", "text", "doc_id")
    scored = checkpointed(scored.select("doc_id", "rare", "posterior"))
    chances = [x for i, n in enumerate(common) for x in (F.lit(n), F.col("posterior")[f"p{i}"])]
    domains = F.create_map(*chances) if chances else F.lit(None).cast("map<string, double>")
    domains = F.when(F.col("rare").isNotNull(), F.create_map("rare", F.lit(1.0))).otherwise(domains)
    rated = with_rates(scored, "rate", scored, "posterior", "rare", common, "doc_id", shares)
    return rated.select("doc_id", F.col("posterior")["tokens"].alias("n_words"), domains.alias("domains"), "rate", copies_of(F.col("rate"), "doc_id").alias("copies"))


def mixed(
    docs: DataFrame, domain: str = "lang", text: str = "text", doc_id: str = "doc_id", shares: Mapping[str, float] | None = None
) -> DataFrame:
    """Documents repeated by their fitted rates, with the columns they came with.

    By default small domains are repeated and every document stays at least
    once; without any labelled row the documents come back as they are. With
    wanted ``shares`` of all words by domain the number of words stays about
    the same, so documents of domains that have too many are left out.
    """
    posterior, rare, rate, copy = (unused_name(docs, n) for n in ("mix_posterior", "mix_rare", "mix_rate", "mix_copy"))
    scored, common = with_domains(docs, posterior, rare, domain, text, doc_id)
    rated = with_rates(scored, rate, checkpointed(scored.select(posterior, rare)), posterior, rare, common, doc_id, shares, 1.0 if shares is None else 0.0)
    return rated.withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies_of(F.col(rate), doc_id).cast("int")))).select(*docs.columns)
