from pyspark.sql import functions as F

from tidemark.llm import quality_rules

PROSE = " ".join(f"word{i}" for i in range(80))
SYMBOLS = " ".join(f"word{i}#" for i in range(80))
SOME_SYMBOLS = " ".join(f"word{i}" + "#" * (i % 6 == 0) for i in range(80))


def slow_counts(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    copied = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), symbols, copied, len(repeated), len(lines)


def test_counts_match_a_plain_count():
    for text in [None, "", " \n ", "a b a b a b", "é ü 😀|x\n\n|\nx\n|", "a b c\na b c\nd", PROSE, SYMBOLS, "\x1ca b"]:
        assert quality_rules.text_counts(None if text is None else text.encode()) == slow_counts(text)


def judge(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_counts int")
    return docs, {r.doc_id for r in quality_rules.kept_documents(docs).collect()}


def test_documents_of_failing_hosts_keep_to_stricter_limits(spark):
    # Made-up documents: host "bad" mostly fails, so a few symbols are too many there.
    rows = [(i, SYMBOLS, "bad", None) for i in range(40)] + [(100, SOME_SYMBOLS, "bad", 1), (101, PROSE, "bad", 1)]
    rows += [(200 + i, PROSE, "good", 1) for i in range(40)] + [(300, SOME_SYMBOLS, "good", 1), (301, SYMBOLS, "good", 1)]
    rows += [(400, SOME_SYMBOLS, None, 1), (401, None, None, None), (402, "", "good", 1), (403, "few words", "new", 1)]
    docs, kept = judge(spark, rows)
    assert kept == {101, 300, 400, *range(200, 240)}
    assert quality_rules.kept_documents(docs).columns == docs.columns


def test_a_small_host_is_not_judged_by_one_document(spark):
    rows = [(i, SYMBOLS if i % 10 == 0 else PROSE, f"host{i % 7}", None) for i in range(140)]
    rows += [(900, SYMBOLS, "small", None), (901, SOME_SYMBOLS, "small", None), (902, PROSE, "small", None)]
    _, kept = judge(spark, rows)
    assert {901, 902} <= kept and 900 not in kept


def test_empty_table_and_repeated_rows(spark):
    docs, kept = judge(spark, [(1, PROSE, "a", 1), (1, PROSE, "a", 1)])
    assert quality_rules.kept_documents(docs).count() == 2
    assert quality_rules.kept_documents(docs.filter(F.lit(False))).count() == 0
