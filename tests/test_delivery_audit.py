import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from tidemark.operators import delivery_audit
from tidemark.plans import ingest, profiles
from tidemark.presets import PROFILE_FIELDS


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
def test_audit_equals_a_search_for_each_record(spark, data_root, scratch, sf):
    tables = os.path.join(data_root, sf)
    text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v)
    pages = {r.page_id: r for r in spark.read.parquet(f"{tables}/api_pages.parquet").select("page_id", "run_id", "requested_at").collect()}
    sent = defaultdict(list)
    for r in profiles.decoded_messages(spark, tables).select("timestamp", *PROFILE_FIELDS).collect():
        sent[tuple(r[1:])].append(r[0])
    table = {r.username: tuple(r) for r in profiles.stored_with_messages(spark, tables).select(*PROFILE_FIELDS).collect()}
    want, lost = {r.run_id: [0, 0, 0, 0, None] for r in pages.values()}, set()
    for r in ingest.ingest_pages_to_topic(spark, tables).collect():
        page, record = pages[r.page_id], tuple(text(json.loads(r.value)[f]) for f in PROFILE_FIELDS)
        row, held = want[page.run_id], table.get(r.username)
        after = [t for t in sent[record] if t >= page.requested_at]
        row[:4] = row[0] + 1, row[1] + bool(after), row[2] + (held == record), row[3] + (held not in (None, record))
        if after:
            row[4] = max(row[4] or 0, (min(after) - page.requested_at).total_seconds())
        else:
            lost.add((r.page_id, r.result_index))
    got = ingest.ingest_delivery_audit(spark, tables, f"{scratch}/audit").collect()
    assert {r.run_id: list(r)[1:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/audit/undelivered").select("page_id", "result_index").collect()} == lost


def test_first_message_at_or_after_the_request(spark):
    at = lambda s: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)
    # made-up profiles that differ in their user name alone
    frame = lambda rows, extra: spark.createDataFrame([(at(s), *([name] * 11)) for name, s in rows], f"{extra} timestamp, " + ", ".join(f"{f} string" for f in PROFILE_FIELDS))
    records = frame([("a", 100), ("a", 3700), ("b", 50), ("c", 9000), ("d", 0), ("d", 0)], "requested_at")
    messages = frame([("a", 99), ("a", 100), ("a", 9000), ("a", 20_000), ("b", 49), ("c", 90_000), ("d", 7300), ("d", 7200), ("d", 7200)], "timestamp")
    got = delivery_audit.with_arrival(records, messages, records.select(*PROFILE_FIELDS).distinct().limit(0)).collect()
    assert sorted((r.username, r.requested_at, r.delivered_at) for r in got) == [
        ("a", at(100), at(100)), ("a", at(3700), at(9000)), ("b", at(50), None), ("c", at(9000), at(90_000)), ("d", at(0), at(7200)), ("d", at(0), at(7200))]
