import datetime as dt

import pytest

from tidemark.operators import keyed
from tidemark.presets import NON_KEY_COLUMNS, TABLE_COLUMNS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = ", ".join(f"{c} string" for c in TABLE_COLUMNS) + ", timestamp timestamp, partition int, offset long"


def _row(user, first, ts_s, part=0, off=0, **other):
    """A made-up valid message row for the test."""
    vals = {c: None for c in TABLE_COLUMNS}
    vals.update(username=user, first_name=first, **other)
    return tuple(vals[c] for c in TABLE_COLUMNS) + (T0 + dt.timedelta(seconds=ts_s), part, off)


def test_latest_per_key_orders_by_timestamp_partition_offset(spark):
    rows = [
        _row("a", "old", 10, 0, 5), _row("a", "new", 20, 0, 1), _row("a", "late", 15, 2, 9),
        _row("b", "p0", 30, 0, 7), _row("b", "p1", 30, 1, 3),
        _row("c", "x", 5, 0, 1), _row("c", "y", 5, 0, 2),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.username: r.first_name for r in keyed.latest_per_key(df).collect()}
    assert got == {"a": "new", "b": "p1", "c": "y"}


def test_upsert_replaces_whole_row_and_keeps_other_rows(spark):
    stored = spark.createDataFrame(
        [("a", "A0", "L0", "female", None, None, "e", None, None, "p", None),
         ("z", "Z0", None, None, None, None, None, None, None, None, None)],
        ", ".join(f"{c} string" for c in TABLE_COLUMNS))
    msgs = spark.createDataFrame([_row("a", "A1", 10), _row("new", "N", 11, email="n@x.io")], SCHEMA)
    got = {r.username: r for r in keyed.upsert_latest(stored, msgs).collect()}
    assert set(got) == {"a", "z", "new"}
    assert got["a"].first_name == "A1" and got["a"].last_name is None and got["a"].phone is None
    assert got["z"].first_name == "Z0"
    assert got["new"].email == "n@x.io"


def test_store_changes(spark):
    cols = ", ".join(f"{c} string" for c in TABLE_COLUMNS)
    stored = spark.createDataFrame(
        [("same", "S", None, None, None, None, None, None, None, None, None),
         ("upd", "U", None, None, None, None, "old@x.io", None, None, None, None)], cols)
    latest = spark.createDataFrame(
        [("same", "S", None, None, None, None, None, None, None, None, None),
         ("upd", "U", None, None, None, None, None, None, None, "123", None),
         ("ins", "I", None, None, None, None, None, None, None, None, None)], cols)
    got = {r.username: (r.change, r.changed_columns) for r in keyed.store_changes(stored, latest).collect()}
    assert got == {"same": ("unchanged", []), "upd": ("update", ["email", "phone"]), "ins": ("insert", [])}
    assert list(NON_KEY_COLUMNS).index("email") < list(NON_KEY_COLUMNS).index("phone")


@pytest.mark.parametrize("bucket_seconds", [86_400, 10, 7])
def test_profile_versions_collapse_repeats(spark, bucket_seconds):
    rows = [_row("a", "v1", 10), _row("a", "v1", 20, 0, 1), _row("a", "v2", 30), _row("a", "v1", 40),
            _row("b", "only", 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.username, r.first_name, r.valid_from, r.valid_to, r.is_current)
                 for r in keyed.profile_versions(df, bucket_seconds=bucket_seconds).collect())
    ts = lambda s: (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)
    assert got == [
        ("a", "v1", ts(10), ts(30), False),
        ("a", "v1", ts(40), None, True),
        ("a", "v2", ts(30), ts(40), False),
        ("b", "only", ts(5), None, True),
    ]
