"""The ingest parses each page once, and a run's records lie in few files."""

import datetime as dt
import glob
import json

import pytest

from tidemark.plans import ingest
from tidemark.schemas import API_PAGES
from tidemark.sources.pages import classify_pages, page_results

RUNS, PAGES_PER_RUN = 4, 12


@pytest.fixture()
def pages(spark):
    """Made-up pages of several runs, each with a valid profile and one without a phone."""
    def profile(username, phone):
        return {
            "gender": "female", "name": {"title": "Ms", "first": "Ann", "last": "Doe"}, "email": "ann@example.com",
            "location": {"street": {"number": 1, "name": "Road"}, "city": "C", "state": "S", "country": "X", "postcode": "1"},
            "login": {"uuid": "u", "username": username}, "dob": {"date": "d"}, "registered": {"date": "2020-01-01T00:00:00.000Z"},
            "phone": phone, "picture": {"medium": "p"},
        }

    rows = [(i, i % RUNS, dt.datetime(2026, 3, 2), "http://x/?results=2", 200,
             json.dumps({"results": [profile(f"ann{i}", "1"), profile("silent", None)]})) for i in range(RUNS * PAGES_PER_RUN)]
    return spark.createDataFrame(rows, API_PAGES)


def test_a_page_is_parsed_once(pages, capsys):
    page_results(classify_pages(pages)).explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 1


def test_a_run_has_few_files(spark, pages, scratch):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        paths = ingest.run_ingest(spark, pages, scratch)
    finally:
        spark.conf.set(name, before)
    for output in ("messages", "quarantine"):
        assert spark.read.parquet(paths[output]).count() == RUNS * PAGES_PER_RUN
        assert len(glob.glob(f"{paths[output]}/*/*.parquet")) < RUNS + int(spark.conf.get("spark.sql.shuffle.partitions"))
