"""Write semantics: run partitions are replaced, not appended; bootstrap never truncates."""

import os

from pyspark.sql import functions as F

from tidemark.plans import ingest
from tidemark.sources.store import ProfileStore
from tidemark.sources.tables import read_table


def test_rewriting_a_run_replaces_only_its_partitions(spark, sf01, scratch):
    pages = read_table(spark, sf01, "api_pages")
    out = os.path.join(scratch, "ingest")
    paths = ingest.run_ingest(spark, pages, out)
    first = {name: spark.read.parquet(p).count() for name, p in paths.items()}
    ingest.run_ingest(spark, pages, out)
    again = {name: spark.read.parquet(p).count() for name, p in paths.items()}
    assert first == again
    # Add a made-up second run copied from the first: earlier partitions stay.
    other = pages.withColumn("run_id", F.col("run_id") + 1000).withColumn("page_id", F.col("page_id") + 10**6)
    ingest.run_ingest(spark, other, out)
    msgs = spark.read.parquet(paths["messages"])
    assert msgs.select("run_id").distinct().count() == 2 * pages.select("run_id").distinct().count()
    assert msgs.count() == 2 * first["messages"]


def test_bootstrap_keeps_existing_rows_and_creates_empty_tables(spark, sf001, scratch):
    stored = read_table(spark, sf001, "stored_profiles")
    existing = ProfileStore(spark, os.path.join(scratch, "existing"), namespace="ns_a", table="existing_users")
    existing.bootstrap(stored)
    existing.bootstrap(stored.limit(1))
    existing.bootstrap()
    table = spark.table(existing.qualified_name)
    assert table.columns == ["username", "first_name", "last_name", "gender", "address", "post_code", "email",
                             "dob", "registered_date", "phone", "picture"]
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, stored.collect()))
    fresh = ProfileStore(spark, os.path.join(scratch, "fresh"), namespace="ns_b", table="fresh_users")
    fresh.bootstrap()
    fresh.bootstrap()
    assert spark.table(fresh.qualified_name).count() == 0


def test_rerun_of_a_run_replaces_its_rejects_and_keeps_other_runs(spark, scratch):
    import datetime as dt
    import json

    from tidemark.plans.ingest import run_ingest

    def page(page_id, run_id, postcode, last="Doe"):
        # Made-up profile.
        profile = {
            "gender": "female", "name": {"title": "Ms", "first": "Ann", "last": last}, "email": "ann@example.com",
            "location": {"street": {"number": 1, "name": "Road"}, "city": "C", "state": "S", "country": "X", "postcode": "@"},
            "login": {"uuid": "u", "username": f"ann{page_id}"}, "dob": {"date": "d"}, "registered": {"date": "2020-01-01T00:00:00.000Z"},
            "phone": "1", "picture": {"medium": "p"},
        }
        body = json.dumps({"results": [profile]}).replace('"@"', postcode)
        return (page_id, run_id, dt.datetime(2026, 3, 2), "http://x/?results=1", 200, body)

    schema = "page_id long, run_id long, requested_at timestamp, url string, http_status int, body string"
    run = lambda *pages: run_ingest(spark, spark.createDataFrame(pages, schema), scratch)
    count = lambda name: {r.run_id: r["count"] for r in spark.read.parquet(paths[name]).groupBy("run_id").count().collect()}
    paths = run(page(1, 1, "100.0"), page(2, 1, "1e2"), page(3, 1, "0"), page(4, 1, '"0100"'))
    assert count("messages") == {1: 2} and count("quarantine") == {1: 2}
    run(page(5, 2, "7"))
    run(page(1, 1, "100"), page(3, 1, "0"), page(4, 1, '"0100"'))
    assert count("messages") == {1: 3, 2: 1} and count("quarantine") == {} and count("field_report") == {}
