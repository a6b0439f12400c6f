import datetime as dt
import json
import os
from collections import defaultdict

from tidemark.plans import ingest

PAGES = "page_id long, run_id long, requested_at timestamp, url string, http_status int, body string"


def land(spark, folder, *bodies):
    rows = [(i, i // 2, dt.datetime(2026, 3, 2), "http://x/?results=1", 200, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, PAGES).write.parquet(os.path.join(folder, "api_pages.parquet"))


def profile(number):
    """A made-up profile with the same number, as written, in every place that can hold one."""
    text = json.dumps({
        "gender": "@", "name": {"first": "@", "last": "@"}, "email": "@", "login": {"username": "@"}, "dob": {"date": "@"},
        "location": {"street": {"number": "@", "name": "Road"}, "city": "@", "state": "S", "country": "X", "postcode": "@"},
        "registered": {"date": "@"}, "phone": "@", "picture": {"medium": "@"},
    })
    return f'{{"results": [{text.replace(chr(34) + "@" + chr(34), number)}]}}'


def test_numbers_keep_their_fraction_everywhere(spark, scratch):
    written = {"100.0": "100.0", "1.50": "1.5", "1e5": "100000.0", "1234": "1234", "-0.25": "-0.25", "12345678.0": "12345678.0",
               "0": "0", "true": "true", '"100.0"': "100.0", '"1.50"': "1.50", "null": None, "1E2": "100.0", "7.25e1": "72.5",
               "1.23456785e7": "12345678.5", "2.5e-4": "0.00025"}
    land(spark, scratch, *map(profile, written))
    flat = {r.page_id: r for r in ingest.flatten_profile(spark, scratch).collect()}
    sent = {r.page_id: json.loads(r.value, parse_float=str, parse_int=str) for r in ingest.encode_json(spark, scratch).collect()}
    for i, text in enumerate(written.values()):
        address = None if text is None else f"{text} Road, {text}, S, X"
        values = flat[i].asDict()
        assert values.pop("address") == address == sent[i].pop("address")
        assert values.pop("page_id") == i and values.pop("result_index") == 0
        assert set(values.values()) == {text}
        same = (lambda v: float(v)) if text and text[-1].isdigit() and not isinstance(sent[i]["phone"], bool) else (lambda v: v if v is None else str(v).lower())
        assert {same(v) for v in sent[i].values()} == {same(text)}


def by_recursion(value, path=""):
    if isinstance(value, dict):
        inner = set().union(*(by_recursion(v, f"{path}.{k}" if path else k) for k, v in value.items()))
        return inner | {(path, "object")}
    if isinstance(value, list):
        return set().union(*(by_recursion(v, path + "[]") for v in value)) | {(path, "array")}
    names = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "fraction"}
    return {(path, names[type(value)])}


def expected_drift(pages):
    counts, first = defaultdict(int), {}
    seen = set()
    for page, run, body in sorted(pages, key=lambda p: p[1]):
        if page not in seen:
            seen.add(page)
            for record in json.loads(body)["results"]:
                for kind in by_recursion(record):
                    counts[run, *kind] += 1
                    first.setdefault(kind, run)
    return {(run, path, kind, n, first[path, kind] == run) for (run, path, kind), n in counts.items()}


def test_drift_sees_any_depth_and_kind_of_number(spark, scratch):
    deep = "1"
    for i in range(20):
        deep = f'{{"k{i}": {deep}}}' if i % 2 else f"[{deep}, null]"
    bodies = [
        '{"results": [{"a": 1, "b": {"c": [1, 2.5, "x"]}}, {"a": 1.0}, {"a": 1, "a": null}, 7, "text", []]}',
        f'{{"results": [{{"deep": {deep}}}], "info": {{"z": 1}}}}',
        '{"results": [{"a": 1e3, "b": {"c": []}, "": {"": true}, "x.y": "", "é\\u00e9": false}]}',
        '{"results": []}',
    ]
    land(spark, scratch, *bodies, '{"results": [{"cut": 1}', '{"results": {"no": "array"}}')
    got = {tuple(r) for r in ingest.api_schema_drift(spark, scratch).collect()}
    assert got == expected_drift([(i, i // 2, b) for i, b in enumerate(bodies)])
    assert any(path.count("k") == 10 and kind == "integer" for _, path, kind, _, _ in got)


def test_drift_equals_recursion_over_the_landed_pages(spark, data_root):
    for sf in ("sf0.001", "odd"):
        tables = os.path.join(data_root, sf)
        usable = {r.page_id for r in ingest.read_api_pages(spark, tables).filter("usable").collect()}
        pages = [(r.page_id, r.run_id, r.body) for r in spark.read.parquet(f"{tables}/api_pages.parquet").collect() if r.page_id in usable]
        assert {tuple(r) for r in ingest.api_schema_drift(spark, tables).collect()} == expected_drift(pages)
