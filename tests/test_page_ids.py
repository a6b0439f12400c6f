"""Published records have a place on the topic whatever the ids of their pages are."""

import datetime as dt
import json
import os

import pytest

from tidemark.plans import ingest
from tidemark.schemas import TABLES

PAGES = (1, 10**13, 2**62, 2**63 - 1)


@pytest.fixture()
def tables(spark, scratch):
    """Made-up pages with ids up to the largest, each with its own user, one that all share and one without a phone; and a stored user."""
    def profile(username, phone):
        return {
            "gender": "female", "name": {"title": "Ms", "first": "Ann", "last": "Doe"}, "email": "ann@example.com",
            "location": {"street": {"number": 1, "name": "Road"}, "city": "C", "state": "S", "country": "X", "postcode": "1"},
            "login": {"uuid": "u", "username": username}, "dob": {"date": "d"}, "registered": {"date": "2020-01-01T00:00:00.000Z"},
            "phone": phone, "picture": {"medium": "p"},
        }

    def body(i):
        return json.dumps({"results": [profile(f"ann{i}", "1"), profile("shared", str(i)), profile("silent", None)]})

    rows = {"api_pages": [(page, 7, dt.datetime(2026, 3, 2), "http://x/?results=3", 200, body(i)) for i, page in enumerate(PAGES)]}
    rows["stored_profiles"] = [("bob", *[None] * 10)]
    for name in ("api_pages", "profile_messages", "stored_profiles"):
        spark.createDataFrame(rows.get(name, []), TABLES[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_delivery_audit_takes_any_page_id(spark, tables):
    assert [tuple(r) for r in ingest.ingest_delivery_audit(spark, tables).collect()] == [(7, 8, 0, 0, 0, None)]


def test_later_page_of_a_username_wins_in_the_store(spark, tables):
    phones = {r.username: r.phone for r in ingest.ingest_pages_to_store(spark, tables).collect()}
    assert phones == {"ann0": "1", "ann1": "1", "ann2": "1", "ann3": "1", "bob": None, "shared": "3"}

def test_topic_takes_any_page_id(spark, tables):
    published = ingest.ingest_pages_to_topic(spark, tables).select("page_id", "result_index").collect()
    assert sorted(map(tuple, published)) == [(page, place) for page in PAGES for place in (0, 1)]

def test_quarantine_takes_any_page_id(spark, tables):
    rejects = ingest.ingest_reject_quarantine(spark, tables).select("page_id", "result_index", "username").collect()
    assert sorted(map(tuple, rejects)) == [(page, 2, "silent") for page in PAGES]
