import os
import random
import sys

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import records


def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


LIBRARY, ENCODE = tokenizers.Tokenizer.from_str(tokenizer_json()), records.token_encoder(tokenizer_json())
TEXTS = ["", " ", "a b", "a  b", "end. \n Next", "x.\nY, it's 's", "_.\nz", " lead", "trail ", "ünï 日本 語", "a  b", "<|endoftext|> x"]


def test_ids_equal_the_librarys():
    library = tokenizers.Tokenizer.from_str(tokenizer_json())
    got = [np.frombuffer(x, "<u4").tolist() for x in records.token_encoder(tokenizer_json())(TEXTS)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in TEXTS]


@given(st.lists(st.text(st.sampled_from("abZé日 \n\t.,'!19"), max_size=30), max_size=20))
@settings(max_examples=300, deadline=None)
def test_ids_of_any_text_equal_the_librarys(texts):
    expected = [e.ids for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ENCODE(texts)] == expected


def test_ids_at_marks_and_odd_white_space(monkeypatch):
    monkeypatch.setattr(records, "KNOWN_IDS", 2000)
    encode, pick = records.token_encoder(tokenizer_json()), random.Random(3)
    # made-up texts: letters, marks and white space in any order
    parts = [*"abé日×½1.,'%\t\r\x0b\x1c\x85\xa0\u3000\u0301", *" \n" * 4, "'s", "\r\n", "\0"]
    for _ in range(20):
        texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(200)]
        expected = [e.ids for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == expected


def test_new_words_are_encoded_together():
    encode, calls = records.token_encoder(tokenizer_json()), []
    pick = random.Random(4)
    text = " ".join("".join(pick.choices("abcdefghij", k=12)) for _ in range(5000))
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        encode([text])
    finally:
        sys.setprofile(None)
    assert len(calls) < 5000 / 2


def test_records_round_trip_in_order_and_by_index(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "TASK_BYTES", 400)
    monkeypatch.setattr(records, "SHARD_RECORDS", 3)
    rows = [(10 - i, t, "x") for i, t in enumerate([*TEXTS, None])] + [(None, "a b", "x"), (3, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    folder = f"{scratch}/tokens"
    records.write_records(docs, folder, tokenizer_json())
    found = records.read_records(spark, folder).orderBy("shard", "at").collect()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i)) and len(found) == len(rows)
    assert len({r.shard for r in found}) > 1
    encode = records.token_encoder(tokenizer_json())
    wanted = sorted((str(i), encode([t or ""])[0] + b"\0" * 4) for i, t, _ in rows)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == wanted

    index = spark.read.parquet(f"{folder}/index")
    assert {(r.shard, r["at"], r.n_ids) for r in index.collect()} == {(r.shard, r["at"], len(r.ids) // 4) for r in found}
    some = records.read_records(spark, folder, index.filter("doc_id % 2 = 0"))
    assert sorted((r.doc_id, bytes(r.ids)) for r in some.collect()) == sorted((r.doc_id, bytes(r.ids)) for r in found if r.doc_id is not None and r.doc_id % 2 == 0)


def test_damage_is_noticed():
    data = bytearray(records.frame(5, np.array([1, 2, 3]), 2) + b"\n")
    doc_id, ids, end = records.read_frame(memoryview(bytes(data)), 0)
    assert (doc_id, ids.tolist(), end) == (5, [1, 2, 3], len(data))
    data[-7] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.read_frame(memoryview(bytes(data)), 0)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    records.write_records(docs, f"{scratch}/tokens", tokenizer_json())
    assert records.read_records(spark, f"{scratch}/tokens").count() == 0
