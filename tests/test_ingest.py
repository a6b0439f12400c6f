import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tidemark.operators import ingest_rules, profiles, stream_rules
from tidemark.plans import ingest
from tidemark.presets import PROFILE_FIELDS
from tidemark.sources.pages import allow_duplicate_json_keys, classify_pages, page_results


def _good(**over):
    """A made-up API result that passes every rule, with fields overridden."""
    e = {
        "gender": "female",
        "name": {"title": "Ms", "first": "Ada", "last": "Lee"},
        "location": {"street": {"number": 12, "name": "Mill Road"}, "city": "Leeds", "state": "Yorkshire",
                     "country": "United Kingdom", "postcode": "LS1 1AA"},
        "email": "ada.lee@example.com",
        "login": {"uuid": "u-1", "username": "adalee"},
        "dob": {"date": "1990-01-01T00:00:00.000Z", "age": 30},
        "registered": {"date": "2020-01-01T00:00:00.000Z", "age": 5},
        "phone": "0123", "cell": "0456",
        "picture": {"large": "l", "medium": "m", "thumbnail": "t"},
    }
    for path, value in over.items():
        node = e
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        if value is ref.MISSING:
            node.pop(keys[-1], None)
        else:
            node[keys[-1]] = value
    return e


CASES = [
    {},
    {"gender": None},
    {"gender": ""},
    {"gender": "Male"},
    {"phone": None},
    {"name.first": 42},
    {"name.first": 0},
    {"location.postcode": 1.5},
    {"location.postcode": True},
    {"location.postcode": 1234},
    {"location.postcode": "01234"},
    {"email": ""},
    {"email": "ada@example.com\n"},
    {"email": 7},
    {"login.username": ""},
    {"login.username": None},
    {"login.username": "ab"},
    {"login.username": "x" * 31},
    {"login.username": "\U0001F600\U0001F600\U0001F600"},
    {"login": ref.MISSING},
    {"registered.date": "２０２０-01-01T00:00:00.000Z"},
    {"registered.date": "2024-13-45T99:99:99X000Z"},
    {"location.state": ref.MISSING},
    {"location.street.number": None},
    {"name.first": " "},
    {"name.last": []},
    {"name.last": {}},
]


@pytest.fixture(scope="module")
def judged(spark):
    allow_duplicate_json_keys(spark)
    # Made-up landed pages: one usable page holding every case, a repeated
    # copy of it, a failed fetch, a truncated body and a body without results.
    body = json.dumps({"results": [_good(**c) for c in CASES] + [None, "x"], "info": {}})
    pages = spark.createDataFrame([
        (1, 10, "http://api/?results=100", 200, body),
        (1, 10, "http://api/?results=100", 200, body),
        (2, 10, "http://api/?results=100", 503, None),
        (3, 11, "http://api/?results=abc", 200, body[:500]),
        (4, 11, "http://api/", 200, '{"results": {"a": 1}}'),
        (5, 11, "http://api/", 200, '{"results": []} trailing'),
    ], "page_id long, run_id long, url string, http_status int, body string").withColumn(
        "requested_at", F.current_timestamp())
    classified = classify_pages(pages)
    leaves = profiles.with_leaves(page_results(classified, keep=("page_id", "run_id")))
    return classified, ingest_rules.with_verdict(leaves), body


def test_page_classification(judged):
    classified, _, _ = judged
    rows = {r.page_id: r for r in classified.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert not rows[5].usable
    assert rows[1].usable and rows[1].result_count == len(CASES) + 2 and rows[1].requested_count == 100
    assert not rows[2].usable and rows[2].result_count is None
    assert not rows[3].usable and rows[3].requested_count is None
    assert not rows[4].usable and rows[4].requested_count is None


def test_ingest_verdicts_match_brute_force(judged):
    _, verdicts, body = judged
    elements = json.loads(body)["results"]
    got = {r.result_index: r for r in verdicts.select(
        "result_index", "required_fields", "email_format", "date_format", "invalid_data_types",
        "constraint_violations", "is_valid", "username_unique", *profiles.flat_text_columns()).collect()}
    assert len(got) == len(elements)
    for i, e in enumerate(elements):
        raw, flat = ref.flatten(e)
        exp = ref.ingest_verdict(raw)
        r = got[i]
        assert r.required_fields == exp["required_fields"], e
        assert r.email_format == exp["email_format"], e
        assert r.date_format == exp["date_format"], e
        assert r.invalid_data_types == exp["invalid_data_types"], e
        assert (r.constraint_violations or None) == exp["constraint_violations"], e
        assert r.is_valid == exp["is_valid"], e
        assert r.username_unique is True
        for f in PROFILE_FIELDS:
            assert r[f] == flat[f], (e, f)


def test_encoding_keeps_types_and_decodes_to_flat_text(spark, judged):
    _, verdicts, _ = judged
    enc = verdicts.select("result_index", profiles.encoded_value().alias("value"), *profiles.flat_text_columns())
    rows = enc.collect()
    for r in rows:
        obj = json.loads(r.value)
        assert sorted(obj) == sorted(PROFILE_FIELDS)
    by_index = {r.result_index: r for r in rows}
    assert json.loads(by_index[CASES.index({"location.postcode": 1234})].value)["post_code"] == 1234
    decoded = stream_rules.decode_profiles(
        enc.select("result_index", F.col("value").cast("binary").alias("value")), keep=("result_index",))
    for d in decoded.collect():
        for f in PROFILE_FIELDS:
            assert d[f] == by_index[d.result_index][f]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ingest_quarantine_and_published_split_the_records(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    pages = {}
    for r in pq.read_table(f"{d}/api_pages.parquet").to_pylist():
        pages[r["page_id"]] = r
    exp_valid, exp_invalid = set(), set()
    for pid, r in pages.items():
        for i, e in enumerate(ref.page_records(r["body"], r["http_status"]) or []):
            raw, _ = ref.flatten(e)
            (exp_valid if ref.ingest_verdict(raw)["is_valid"] else exp_invalid).add((pid, i))
    published = {(r.page_id, r.result_index) for r in ingest.ingest_pages_to_topic(spark, d).collect()}
    rejected = {(r.page_id, r.result_index) for r in ingest.ingest_reject_quarantine(spark, d).collect()}
    assert published == exp_valid
    assert rejected == exp_invalid


def test_reports_are_consistent(spark, sf001):
    summary = {r.run_id: r for r in ingest.validation_summary(spark, sf001).collect()}
    by_rule = ingest.report_by_rule(spark, sf001).collect()
    for r in by_rule:
        assert r.total_invalid == summary[r.run_id].invalid_records
    for run, s in summary.items():
        assert s.total_records == s.valid_records + s.invalid_records
        rules = {r.rule: r.failures for r in by_rule if r.run_id == run}
        assert rules["data_types"] == s.data_types and rules["required_fields"] == s.required_fields
    pages = ingest.page_fetch_report(spark, sf001).collect()
    assert sum(p.results for p in pages) == sum(s.total_records for s in summary.values())


def test_validator_diff_only_lists_disagreements(spark, sf001):
    diff = ingest.validator_profile_diff(spark, sf001).collect()
    assert all(r.ingest_valid != r.stream_valid for r in diff)
