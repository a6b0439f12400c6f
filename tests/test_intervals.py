import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from tidemark.plans import monitor

START = dt.datetime(2026, 3, 2)
NAMES = ("KafkaHighRequestLatency", "SparkHighMemoryUsage", "SparkHighGCTime", "SparkHighCPUUsage")


def second_by_second(left, right):
    """Both sides as (key, start, end) in whole steps; the report from sets of steps."""
    steps = [defaultdict(set), defaultdict(set)]
    for side, rows in zip(steps, (left, right)):
        for key, start, end in rows:
            side[key].update(range(start, end))
    report = {}
    for key in {k for side in steps for k, s in side.items() if s}:
        row = []
        for mine, other in (steps, steps[::-1]):
            runs = []
            for x in sorted(mine[key]):
                if runs and x == runs[-1][-1] + 1:
                    runs[-1].append(x)
                else:
                    runs.append([x])
            row.append((len(runs), sum(not other[key].intersection(r) for r in runs), len(mine[key])))
        (n_a, only_a, s_a), (n_b, only_b, s_b) = row
        report[key] = (n_a, n_b, only_a, only_b, s_a, s_b, len(steps[0][key] & steps[1][key]))
    return report


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
def test_parity_report_equals_a_count_of_tenths(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    tenth = lambda t: round((t - START).total_seconds() * 10)
    firing = monitor.all_alert_states(spark, tables).filter("state = 'firing'").collect()
    evaluated = [((r.alertname, r.instance), tenth(r.tick), tenth(r.tick) + 100) for r in firing]
    received = []
    for r in spark.read.parquet(f"{tables}/pushed_alerts.parquet").collect():
        if r.alertname in NAMES and r.severity == "warning" and r.dev is None:
            end = r.ends_at or r.received_at + dt.timedelta(minutes=5)
            assert all(t.microsecond % 100_000 == 0 for t in (r.starts_at, end)) or r.ends_at is None
            received.append(((r.alertname, r.instance), tenth(r.starts_at), tenth(end)))
    want = second_by_second(evaluated, received)
    got = monitor.alert_parity_report(spark, tables).collect()
    assert {(r.alertname, r.instance) for r in got} == set(want)
    for r in got:
        n_a, n_b, only_a, only_b, *steps = want[r.alertname, r.instance]
        assert (r.evaluated, r.received, r.evaluated_only, r.received_only) == (n_a, n_b, only_a, only_b)
        assert [r.evaluated_s, r.received_s, r.common_s] == pytest.approx([s / 10 for s in steps], abs=0.1 * (n_a + n_b))
