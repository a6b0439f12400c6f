"""Held-out accuracy of the learned scores, and their results for odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.llm import quality_net, toxicity
from tidemark.llm.samples import held_out


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


# Some texts labelled toxic have been overwritten with junk and hold no toxic word any more.
@pytest.mark.parametrize("job, label, least", [(quality_net.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, tables, job, label, least):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", label)
    rows = job(spark, tables).join(labels, "doc_id").filter("held_out").collect()
    for value in (0, 1):
        right = [r.predicted == value for r in rows if r[label] == value]
        assert sum(right) / len(right) >= least


def test_folds_are_the_checksum_of_the_id(spark):
    rows = spark.createDataFrame([(0,), (1,), (12345,), (None,)], "doc_id long").select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("h"))
    assert [r.h for r in rows.collect()] == [4108050209 % 3 == 1, 2212294583 % 3 == 1, 3421846044 % 3 == 1, False]


def test_scores_of_odd_texts(spark):
    # Made-up texts for a table with a null, an empty and a very long one.
    net = quality_net.train([b"word " * 50, b"other words. " * 30] * 4, [0, 1] * 4, epochs=1)
    lexicon, weights = toxicity.learn([], [])
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "long words, " * 100_000)], "doc_id long, text string")
    for column in (quality_net.score_of(F.col("text"), net), toxicity.score_of(F.col("text"), lexicon, weights)):
        scores = [r[0] for r in docs.select(column).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_grammar_reads_clauses_not_words():
    read = toxicity.clause_reader(toxicity.lexicon_of(["fool"], ["dumm"]))
    # Made-up sentences.
    found = {
        "You are a fool": {"aimed": 1}, "what a fool": {"insult": 1}, "he is not a fool": {"denied": 1},
        "she said he was a fool": {"quoted": 1}, "I will kill you": {"aimed": 1}, "they kill time": {}, "Ihr Dummköpfe!": {"aimed": 1},
        "not now, fool": {"insult": 1}, "foolish and befooled": {},
    }
    assert {text: dict(read(text)) for text in found} == found
