import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tidemark.operators import stream_rules
from tidemark.plans import profiles
from tidemark.presets import PROFILE_FIELDS

# Payloads made up for the test, including broken and oddly typed ones.
ODD_PAYLOADS = [
    None,
    b"",
    b"not json",
    b"[1, 2]",
    b'"text"',
    b"null",
    b'{"first_name": "a"',
    b'{"first_name": 42, "last_name": true, "username": "abc", "email": "a@b.co"}',
    b'{"first_name": "x", "first_name": "y"}',
    b'{"first_name": {"nested": 1}, "username": [1]}',
    b'\xff\xfe{"first_name": "x"}',
    b'{"first_name": "caf\\u00e9", "last_name": " ", "email": "a@b.co\\n", "username": "ab",'
    b' "registered_date": "2024-13-45T99:99:99X000Z", "gender": "Male"}',
    b"{}",
    b'{"first_name": "x"}garbage',
    b'{"first_name": "x"} \n',
    b'  {"first_name": "x"}',
    b"   ",
]


def test_decode_matches_reference_on_odd_payloads(spark):
    rows = [(i, v) for i, v in enumerate(ODD_PAYLOADS)]
    df = spark.createDataFrame(rows, "id int, value binary")
    got = {r["id"]: r for r in stream_rules.decode_profiles(df, keep=("id",)).collect()}
    for i, v in rows:
        exp = ref.decode_message(v)
        assert got[i]["corrupt"] == (exp is None), v
        for f in PROFILE_FIELDS:
            assert got[i][f] == (exp[f] if exp else None), (v, f)


def test_flags_match_brute_force_and_are_never_null(spark):
    rows = [(i, v) for i, v in enumerate(ODD_PAYLOADS)]
    df = spark.createDataFrame(rows, "id int, value binary")
    flagged = stream_rules.with_gate_flags(stream_rules.decode_profiles(df, keep=("id",)))
    for r in flagged.collect():
        exp = ref.decode_message(ODD_PAYLOADS[r["id"]]) or {f: None for f in PROFILE_FIELDS}
        fl = ref.stream_flags(exp)
        assert r["required_ok"] == (fl["required_blank"] == 0)
        assert r["email_ok"] == fl["email_ok"]
        assert r["date_ok"] == fl["date_ok"]
        assert r["gender_ok"] == fl["gender_ok"]
        assert r["length_ok"] == fl["length_ok"]
        assert r["is_valid"] == ref.stream_valid(exp)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_gate_and_latest_match_brute_force_on_tables(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    seen = {}
    for r in pq.read_table(f"{d}/profile_messages.parquet").to_pylist():
        if r["topic"] == "user_profile_stream":
            seen[(r["partition"], r["offset"])] = r
    counts = dict(total=0, valid=0, required=0, email=0, date=0, gender=0, length=0)
    latest = {}
    for pos, r in seen.items():
        o = ref.decode_message(r["value"]) or {f: None for f in PROFILE_FIELDS}
        fl = ref.stream_flags(o)
        ok = ref.stream_valid(o)
        counts["total"] += 1
        counts["valid"] += ok
        counts["required"] += fl["required_blank"]
        counts["email"] += not fl["email_ok"]
        counts["date"] += not fl["date_ok"]
        counts["gender"] += not fl["gender_ok"]
        counts["length"] += not fl["length_ok"]
        if ok:
            k = (r["timestamp"], r["partition"], r["offset"])
            if o["username"] not in latest or latest[o["username"]][0] < k:
                latest[o["username"]] = (k, o)
    m = profiles.gate_metrics(spark, d).first()
    assert (m.total_records, m.valid_records, m.invalid_records) == (
        counts["total"], counts["valid"], counts["total"] - counts["valid"])
    assert (m.required_fields, m.email_format, m.date_format, m.gender_values, m.username_length) == (
        counts["required"], counts["email"], counts["date"], counts["gender"], counts["length"])
    got = {r["username"]: r for r in profiles.latest_per_key(spark, d).collect()}
    assert set(got) == set(latest)
    for u, (k, o) in latest.items():
        assert all(got[u][f] == o[f] for f in PROFILE_FIELDS)
        assert (got[u]["partition"], got[u]["offset"]) == (k[1], k[2])


def test_split_partitions_the_messages(spark, sf001):
    split = profiles.gate_split(spark, sf001)
    total = split.count()
    valid = split.filter(F.col("is_valid")).count()
    invalid = split.filter(~F.col("is_valid")).count()
    assert valid + invalid == total
    assert split.filter(F.col("is_valid").isNull()).count() == 0
    assert split.select("partition", "offset").distinct().count() == total


def test_blank_required_fields_count_per_field(spark):
    # Made-up payloads: the first has two blank required fields, the second none.
    df = spark.createDataFrame([
        (b'{"first_name": "", "last_name": null, "username": "abc", "email": "a@b.co",'
         b' "registered_date": "2020-01-01T00:00:00.000Z"}',),
        (b'{"first_name": "a", "last_name": "b", "username": "abc", "email": "a@b.co",'
         b' "registered_date": "2020-01-01T00:00:00.000Z"}',),
    ], "value binary")
    flagged = stream_rules.with_gate_flags(stream_rules.decode_profiles(df, keep=()))
    m = stream_rules.gate_metrics(flagged).first()
    assert (m.total_records, m.valid_records, m.invalid_records, m.required_fields) == (2, 1, 1, 2)
    assert (m.email_format, m.date_format, m.gender_values, m.username_length) == (0, 0, 0, 0)


def test_reject_quarantine_lists_sorted_failed_rules(spark, sf001):
    q = profiles.stream_reject_quarantine(spark, sf001)
    for r in q.collect():
        assert r.failed_rules == sorted(set(r.failed_rules))
        assert len(r.failed_rules) >= 1
    assert q.count() == profiles.gate_metrics(spark, sf001).first().invalid_records


def test_late_messages_do_not_depend_on_offset_buckets(spark, data_root):
    from tidemark.operators import topic_audit
    from tidemark.sources.messages import topic_messages
    from tidemark.sources.tables import read_table

    msgs = topic_messages(read_table(spark, f"{data_root}/odd", "profile_messages"))
    whole = sorted(tuple(r) for r in topic_audit.late_messages(msgs, bucket_offsets=10**12).collect())
    small = sorted(tuple(r) for r in topic_audit.late_messages(msgs, bucket_offsets=5).collect())
    assert whole == small and len(whole) > 0


def test_payloads_that_are_no_json_are_corrupt(spark):
    # Made-up payloads.
    broken = ["{'first_name': 'x'}", '{"a": NaN}', '{"a":1}}', '{"a":1} {}', '{"a":1}garbage}', '{"a":1},{"a":2}', "[{}]", "{}]", '{"a":1}]}', "null", "5", ""]
    whole = ['{"first_name": "x"}', ' {"a": {"b": [1]}}\n', "{}"]
    rows = spark.createDataFrame([(v.encode(),) for v in broken + whole], "value binary")
    got = [r.corrupt for r in stream_rules.decode_profiles(rows, keep=("value",)).collect()]
    assert got == [True] * len(broken) + [False] * len(whole)
