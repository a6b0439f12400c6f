from pyspark.sql import functions as F

from tidemark.llm import passages

PASSAGE = " ".join(f"Part{i} of a passage that many pages have copied word for word." for i in range(5))


def own(name, n=6):
    return " ".join(f"Sentence {i} is what only {name}{i} says here." for i in range(n))


def cut(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, found_id string")
    result = passages.without_repeats(docs, "removed")
    assert result.columns == [*docs.columns, "removed"]
    return {r.doc_id: r for r in result.collect()}


def test_later_copies_go_and_offsets_point_to_them(spark):
    # Made-up documents; the passage starts in the middle of a line in one and has other spacing in another.
    texts = {
        7: f"{own('g')} and then {PASSAGE} and more {own('h')}",
        3: f"{own('c')}\n{PASSAGE}\n{own('d')}",
        9: f"{own('i')}\n{PASSAGE.replace(' ', '  ').upper()}",
        5: own("e") + "\nAll rights reserved.",
        6: own("f") + "\nAll rights reserved.",
    }
    got = cut(spark, [(i, t, "x") for i, t in texts.items()])
    for i in (3, 5, 6):
        assert got[i].text == texts[i] and got[i].removed == []
    for i in (7, 9):
        assert "passage" not in got[i].text.lower()
        (span,) = got[i].removed
        assert passages.unit_digest(texts[i][span.start : span.end].strip().split(".")[0]) == passages.unit_digest(PASSAGE.split(".")[0])
        assert got[i].text == texts[i][: span.start] + texts[i][span.end :]
    assert own("g") in got[7].text and own("h") in got[7].text


def test_repeats_within_a_document_and_odd_rows(spark):
    twice = f"{PASSAGE}\n{own('a')}\n{PASSAGE}"
    got = cut(spark, [(1, twice, None), (2, None, None), (3, "", None), (None, PASSAGE, None), (4, PASSAGE, None)])
    assert got[1].text.count(PASSAGE) == 1 and got[1].text.startswith(PASSAGE)
    assert got[2].text is None and got[3].text == "" and got[None].text == PASSAGE
    assert got[4].text == "" and got[4].removed == [(0, len(PASSAGE))]


def test_repeated_rows_are_one_document_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE)], "doc_id long, text string")
    assert [r.text for r in passages.without_repeats(docs, "removed").collect()] == [PASSAGE] * 2
    assert passages.without_repeats(docs.filter(F.lit(False)), "removed").count() == 0


def test_long_repeats_in_scripts_without_spaces_go(spark):
    # Made-up paragraphs of 80 and more characters, and a short line that stays.
    for passage in ("我们今天早上去海边散步然后回家吃饭" * 5, "เช้านี้เราไปเดินเล่นที่ทะเล" * 5, "今朝は海まで散歩してから家に帰りました" * 5):
        got = cut(spark, [(1, f"{passage}\n版权所有", None), (2, f"{own('a')}\n{passage}\n{own('b')}\n版权所有", None)])
        assert passage in got[1].text and passage not in got[2].text and got[2].text.endswith("版权所有")


def test_different_texts_under_one_id_are_cut_apart(spark):
    # Made-up rows; only the second text of id 2 repeats the passage.
    rows = [(1, PASSAGE), (2, own("a", 9)), (2, PASSAGE)]
    got = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "removed").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, PASSAGE), (2, ""), (2, own("a", 9))]
