import random
import re
from collections import defaultdict

import pytest

from tidemark.llm import lines


def key(line):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute_force(rows, min_documents, spare_first):
    """Kept lines of each distinct (id, text), by a scan over all of them in order of their ids."""
    places = defaultdict(list)
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        for at, line in enumerate((text or "").split("\n")):
            places[key(line)].append((i, text, at))
    gone = set()
    for k, found in places.items():
        if k and len({p[:2] for p in found}) >= min_documents:
            gone.update(found[1:] if spare_first else found)
    return {(i, t): [x for at, x in enumerate((t or "").split("\n")) if (i, t, at) not in gone] for i, t in rows}


def made_rows():
    rng = random.Random(5)
    menu = ["Home | About", "home | about ", "\tHOME | ABOUT\r", "Ärger", "ärger", "", "  ", "日本", *(f"line {i}" for i in range(60))]
    rows = [(i, "\n".join(rng.choices(menu, k=rng.randint(1, 12)))) for i in range(200)]
    very_long = "\n".join(f"own {i}" if i % 70 else "Home | About" for i in range(3000))
    return [*rows, (500, None), (501, ""), (502, "\n\n"), (503, very_long), (504, "home | about"), (None, "line 1\nx"), rows[3], rows[3]]


@pytest.mark.parametrize("frequent", [1, 1000])
@pytest.mark.parametrize("spare_first", [False, True])
def test_kept_lines_equal_brute_force(spark, monkeypatch, frequent, spare_first):
    monkeypatch.setattr(lines, "FREQUENT_LINES", frequent)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, digest string, Keep int")
    found = lines.without_common_lines(docs, min_documents=12, spare_first=spare_first)
    assert found.columns == ["doc_id", "text", "digest", "Keep", "kept_lines"]
    got = found.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t in rows)
    want = brute_force(rows, 12, spare_first)
    assert {(r.doc_id, r.text): r.kept_lines for r in got} == want
    assert want[503, rows[203][1]] != rows[203][1].split("\n")


def test_bitmaps_name_only_documents_that_lose_lines_and_end_with_the_last_one(spark):
    rows = [(i, "\n".join(["own"] * 70 + ["Shared"] + [f"{i}"] * 500)) for i in range(3)] + [(9, "alone")]
    found = lines.keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=3).orderBy("doc").collect()
    assert [r.doc for r in found] == [0, 1, 2]
    dropped = sum(1 << i for i in range(71))
    assert all([w & (1 << 64) - 1 for w in r.keep] == [~dropped & (1 << 64) - 1, ~(dropped >> 64) & (1 << 64) - 1] for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.without_common_lines(docs).count() == 0


def test_no_python_in_the_plan(spark, capsys):
    lines.without_common_lines(spark.createDataFrame([(1, "a")], "doc_id long, text string")).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
