"""Toxicity of documents by a weighted grammar of clauses.

Words of a clause become symbols: insults, threats, people they can aim at,
negations, verbs of reported speech, and everything else. Three small
transducers read them in turn: the first takes back what is negated, the
second marks what is only reported, the third finds what is aimed at someone.
They are composed into one machine that is run over every clause with an
insult or a threat. Its output symbols are counted, and weights for the counts
give the document's probability.

Insults are not only a fixed list: words, and word beginnings in languages
that inflect them, are learned from labelled documents, and so are the weights.
"""

from __future__ import annotations

import math
import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.samples import held_out, labelled_texts
from tidemark.llm.tables import read_corpus

ship_by_value(sys.modules[__name__])

# Words that the grammar knows without learning, in English, German, French and Spanish.
INSULTS = "idiot idiots moron morons scum stupid worthless imbecile bastard Abschaum Trottel connard crétin imbécil estúpido".lower().split()
THREATS = "kill hurt destroy shoot burn stab töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yours he him she her they them these those people du dich dein ihr euch sie tu te toi ton vous votre ils eux tú ti usted ustedes ellos ellas".split()
NEGATIONS = "not no never nobody isn't aren't wasn't don't doesn't nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says say wrote writes called calls claimed quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

#: Texts of either label to learn from, at most, and how much of each.
SAMPLE_ROWS = 800
SAMPLE_CHARACTERS = 4000
#: A learned beginning has this length at least, and needs this share of the toxic texts and this ratio to the others.
SHORTEST, SUPPORT, RATIO = 4, 0.02, 20
LONGEST = 14
#: A beginning is extended while one continuation has this share of its texts.
CONTINUED = 0.9

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
CLAUSE_END = re.compile(r"[.,;:!?\n]")
#: What the grammar writes, with the weight that each has before learning.
FINDINGS = {"insult": 1.5, "aimed": 3.0, "denied": 0.0, "quoted": 0.3}
BIAS = -4.0

#: (state, symbol) -> (next state, symbol written); what is missing copies the symbol and keeps the state.
Transducer = dict[tuple[int, str], tuple[int, str]]
SYMBOLS = ("insult", "threat", "target", "not", "said", "other", "denied", "quoted", "aimed")


def _negation(reach: int = 3) -> Transducer:
    """Insults and threats up to ``reach`` words behind a negation are denied."""
    moves: Transducer = {}
    for state in range(reach + 1):
        moves[state, "not"] = (reach, "not")
        for symbol in ("insult", "threat", "target", "said", "other"):
            denied = state and symbol in ("insult", "threat")
            moves[state, symbol] = (max(0, state - 1), "denied" if denied else symbol)
    return moves


def _reported_speech() -> Transducer:
    """Insults and threats behind a verb of saying are quoted until the clause ends."""
    return {(0, "said"): (1, "said"), (1, "insult"): (1, "quoted"), (1, "threat"): (1, "quoted")}


def _target() -> Transducer:
    """An insult beside a target is aimed, whichever comes first; a threat is one only before its target."""
    return {
        (0, "target"): (1, "other"), (0, "insult"): (2, "insult"), (0, "threat"): (3, "other"),
        (1, "insult"): (1, "aimed"), (1, "threat"): (3, "other"),
        (2, "target"): (1, "aimed"), (2, "threat"): (3, "other"),
        (3, "target"): (1, "aimed"), (3, "insult"): (3, "insult"),
    }


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``. State 0 is the start."""
    numbers, moves, todo = {(0, 0): 0}, {}, [(0, 0)]
    while todo:
        a, b = todo.pop()
        for symbol in SYMBOLS:
            next_a, between = first.get((a, symbol), (a, symbol))
            next_b, written = second.get((b, between), (b, between))
            if (next_a, next_b) not in numbers:
                numbers[next_a, next_b] = len(numbers)
                todo.append((next_a, next_b))
            moves[numbers[a, b], symbol] = (numbers[next_a, next_b], written)
    return moves


GRAMMAR = compose(compose(_negation(), _reported_speech()), _target())


@dataclass(frozen=True)
class Lexicon:
    """Whole words by symbol, and beginnings of insults."""

    words: dict[str, str]
    beginnings: tuple[str, ...]

    def symbol(self, word: str) -> str:
        return self.words.get(word) or ("insult" if self.beginnings and word.startswith(self.beginnings) else "other")


def learned_insults(texts: list[bytes], labels: list[int]) -> tuple[list[str], list[str]]:
    """Whole words and word beginnings that toxic texts have and others hardly ever."""
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        words = {w + "$" for w in WORD.findall(text.decode("utf-8", "replace").lower())}
        (toxic if label else clean).update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
    least = max(5, SUPPORT * sum(labels))
    marked = {b for b, n in toxic.items() if n >= least and n >= RATIO * clean[b]}
    longer: dict[str, list[str]] = {}
    for b in marked:
        longer.setdefault(b[:-1], []).append(b)
    words, beginnings = [], []
    for b in sorted(b for b in marked if b[:-1] not in marked):
        while more := [x for x in longer.get(b, ()) if toxic[x] >= CONTINUED * toxic[b]]:
            b = more[0]
        (words if b.endswith("$") else beginnings).append(b.removesuffix("$"))
    return words, beginnings


def lexicon_of(insults: list[str], beginnings: list[str]) -> Lexicon:
    """The fixed words and the learned ones."""
    words = {w: s for s, ws in (("insult", INSULTS + insults), ("threat", THREATS), ("target", TARGETS), ("not", NEGATIONS), ("said", REPORTS)) for w in ws}
    return Lexicon(words, tuple(beginnings))


def clause_reader(lexicon: Lexicon) -> Callable[[str], Counter]:
    """A function that counts what the grammar finds in a text's clauses."""
    search = ahocorasick.Automaton()
    for key in [*lexicon.beginnings, *(w for w, s in lexicon.words.items() if s in ("insult", "threat"))]:
        search.add_word(key, len(key))
    search.make_automaton()

    def read(text: str) -> Counter:
        text, found = text.lower(), Counter()
        starts = [end - size + 1 for end, size in search.iter(text)]
        starts = [s for s in starts if s == 0 or not text[s - 1].isalnum()]
        if not starts:
            return found
        ends = [m.start() for m in CLAUSE_END.finditer(text)]
        for clause in sorted({bisect_left(ends, s) for s in starts}):
            state = 0
            for word in WORD.finditer(text, ends[clause - 1] + 1 if clause else 0, ends[clause] if clause < len(ends) else len(text)):
                state, written = GRAMMAR[state, lexicon.symbol(word[0])]
                if written in FINDINGS:
                    found[written] += 1
        return found

    return read


def features(found: Counter, text: str) -> list[float]:
    """The logarithms of the counts, and of all findings in a thousand characters."""
    density = 1000 * (found["insult"] + found["aimed"]) / max(len(text), 1000)
    return [*(math.log1p(found[x]) for x in FINDINGS), math.log1p(density), 1.0]


def fit_weights(rows: np.ndarray, labels: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression, held near those known before as far as the rows say nothing."""
    before = np.array([*FINDINGS.values(), 1.0, BIAS])
    weights = before.copy()
    for _ in range(steps if len(rows) else 0):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) - labels
        weights -= 0.5 * (rows.T @ error / len(rows) + 0.002 * (weights - before))
    return weights


def score_of(text: Column, lexicon: Lexicon, weights: np.ndarray) -> Column:
    """The probability that a text is toxic; null counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = clause_reader(lexicon)
        for texts in batches:
            rows = [features(read(t), t) for t in texts.fillna("")]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(rows).reshape(-1, len(weights)) @ weights, -30, 30))), dtype="float64")

    return score(text)


def learn(texts: list[bytes], labels: list[int]) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and weights from labelled texts; without any, the fixed words and weights."""
    lexicon = lexicon_of(*learned_insults(texts, labels))
    read = clause_reader(lexicon)
    rows = [features(read(t), t) for t in (t.decode("utf-8", "replace") for t in texts)]
    return lexicon, fit_weights(np.array(rows), np.array(labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fifth.

    ``score`` is the probability of a toxic document; ``predicted`` is 1 from a
    score of one half. Null and empty texts score low.
    """
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_corpus(spark, tables_dir, "labels", "doc_id", "toxic").filter(~held_out(F.col("doc_id"), 5, 0))
    lexicon, weights = learn(*labelled_texts(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARACTERS))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), score_of(F.col("text"), lexicon, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
