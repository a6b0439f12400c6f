import datetime as dt
import os
import random

import pytest
from tidemark.streaming import scrape_stats

START = dt.datetime(2026, 3, 2)
at = lambda s: START + dt.timedelta(seconds=s)


def notices_in_order(firing, wait, repeat, timeout):
    """Notices of one alert name from {second: members}, decided tick by tick."""
    found, start, before, told = [], None, None, None
    for t in sorted(firing):
        if before is None or t - before > timeout:
            start, told = t, None
        before = t
        if told is None:
            reason = "new" if t - start >= wait else None
        else:
            reason = "changed" if firing[t] != told[1] else "repeat" if t - told[0] >= repeat else None
        if reason:
            told = (t, firing[t])
            found.append((t, reason, firing[t]))
    return found


def ranks_hold(values, row):
    """Whether a range's row has its exact count, and estimates of the right rank among the sorted values."""
    n = len(values)
    for q, x in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        low, high = sum(v < x for v in values) + 1, sum(v <= x for v in values)
        if high < low or low > q * n + 0.01 * n + 1 or high < q * n - 0.01 * n - 1:
            return False
    return row.samples == n and row.p50 <= row.p95 <= row.p99


def test_ranges_of_single_windows_and_late_samples(spark, scratch):
    # made-up scrapes, the second batch late
    rng = random.Random(2)
    rows = [(at(rng.randrange(20_000)), "i", "scrape_duration_seconds", {}, rng.random(), at(30_000)) for _ in range(6000)]
    schema = "ts timestamp, instance string, metric string, labels map<string, string>, value double, received_at timestamp"
    for part in (rows[:4000], rows[3000:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/samples")
        scrape_stats.start_scrape_stats(spark, f"{scratch}/samples", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    spans = [(300, 600), (0, 3600), (3300, 3900), (3300, 11_100), (600, 18_000), (0, 21_600), (900, 900), (90_000, 93_600)]
    ranges = spark.createDataFrame([(at(a), at(b)) for a, b in spans], "range_start timestamp, range_end timestamp")
    got = {(r.range_start, r.range_end): r for r in scrape_stats.range_quantiles(spark, f"{scratch}/out", ranges).collect()}
    assert set(got) == {(at(a), at(b)) for a, b in spans[:6]}
    assert all(ranks_hold([r[4] for r in rows if a <= r[0] < b], row) for (a, b), row in got.items())
