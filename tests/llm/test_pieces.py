import os
import random

import numpy as np
import pytest
import sentencepiece

from tidemark.llm import pieces


@pytest.fixture(scope="module")
def table():
    return pieces.load_pieces(pieces.default_model())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_equal_the_librarys(table, library):
    rng = random.Random(5)
    texts = ["", " ", "a  b   c    ", " " * 50 + "x", "x" * 300, "日本語のテキスト。" * 20, "😀 ok\n\n<s>", "https://example.org/" + "a/b?c=1&" * 40, "▁x ▁"]
    texts += ["".join(rng.choice("aab cdeé.,A\n1 ") for _ in range(rng.randint(1, 40))) for _ in range(500)]
    texts += ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 70))) for _ in range(500)]
    got = [np.frombuffer(x, "<i4").tolist() for x in pieces.encoder(table)(texts)]
    assert got == library.encode(texts)


def test_round_trip_of_a_table(spark, table):
    texts = [None, "", "two words", "  spaces  at  both  ends  ", "línea\n\tタブ 😀", "two words"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    got = {r.doc_id: r for r in pieces.decoded(pieces.encoded(docs, table), table).collect()}
    assert [got[i].text for i in range(len(texts))] == [t or "" for t in texts]
    assert got[0].token_ids == [] and got[2].token_ids == got[5].token_ids
    assert pieces.encoded(docs.limit(0), table).count() == 0
