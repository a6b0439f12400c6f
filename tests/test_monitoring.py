import datetime as dt
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tidemark.operators import jmx, series
from tidemark.plans import monitor
from tidemark.schemas import METRIC_SAMPLES, SCRAPE_TARGETS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _samples(spark, rows):
    """Made-up samples for the test. rows: (seconds after T0, instance, metric, labels, value);
    arrival equals scrape time."""
    data = [(T0 + dt.timedelta(seconds=s), i, m, lab, v, T0 + dt.timedelta(seconds=s)) for s, i, m, lab, v in rows]
    return spark.createDataFrame(data, METRIC_SAMPLES)


def _targets(spark):
    # Made-up scrape targets for the test.
    return spark.createDataFrame([
        ("broker:1", "kafka-controller", None, 10),
        ("spark-master:2", "spark-metrics", "spark-master", 10),
    ], SCRAPE_TARGETS)


def test_tick_value_is_latest_sample_and_ignores_nan(spark):
    df = _samples(spark, [(1, "a", "m", {}, 1.0), (7, "a", "m", {}, 2.0), (7, "a", "m", {}, 3.0),
                          (8, "a", "m", {}, float("nan")), (12, "a", "m", {"k": "v", "a": "b"}, 5.0)])
    got = sorted((r.labels_text, r.value) for r in series.tick_values(df).collect())
    assert got == [("", 3.0), ("a=b,k=v", 5.0)]


def test_rate_handles_resets_without_extrapolation(spark):
    df = _samples(spark, [(0, "a", "process_cpu_seconds_total", {}, 10.0),
                          (10, "a", "process_cpu_seconds_total", {}, 14.0),
                          (20, "a", "process_cpu_seconds_total", {}, 3.0)])
    got = {int((r.tick - T0.replace(tzinfo=None)).total_seconds()): r.rate for r in series.counter_rates(df).collect()}
    assert got[10] == pytest.approx(0.4)
    assert got[20] == pytest.approx(0.35)
    assert 0 not in got


def test_bean_rename_rules(spark):
    beans = spark.createDataFrame([
        (T0, "b", "kafka.server<type=ReplicaManager, name=PartitionCount><>Value", 1.0),
        (T0, "b", "kafka.network<type=RequestMetrics, name=TotalTimeMs, request=Produce><>Value", 1.0),
        (T0, "b", "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec><>Count", 1.0),
        (T0, "b", "java.lang<type=Memory><HeapMemoryUsage>used", 1.0),
        (T0, "b", "Kafka.Server<type=X, name=Y><>Value", 1.0),
        (T0, "b", "kafka.coordinator.group<type=G, name=N><>Value", 1.0),
    ], "ts timestamp, instance string, bean string, value double")
    got = {r.bean: (r.metric, r.rule) for r in jmx.metric_names(beans).collect()}
    assert got == {
        "kafka.server<type=ReplicaManager, name=PartitionCount><>Value": ("kafka_server_replicamanager_partitioncount", 1),
        "kafka.network<type=RequestMetrics, name=TotalTimeMs, request=Produce><>Value":
            ("kafka_network_requestmetrics_totaltimems_request_produce", 3),
        "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec><>Count":
            ("kafka_server_type_brokertopicmetrics_name_bytesinpersec_count", 6),
        "java.lang<type=Memory><HeapMemoryUsage>used": ("java_lang_type_memory_heapmemoryusage_used", 6),
    }


def _brute_states(d):
    s = pq.read_table(f"{d}/metric_samples.parquet").to_pandas()
    tg = pq.read_table(f"{d}/scrape_targets.parquet").to_pandas()
    svc = dict(zip(tg.instance, tg.service))
    s = s[~s.value.isna()].copy()
    s["lt"] = s.labels.apply(lambda m: ",".join(f"{k}={v}" for k, v in sorted(dict(m).items())))
    s["lab"] = s.labels.apply(dict)
    s["us"] = s.ts.apply(lambda x: pd.Timestamp(x).value // 1000)
    s["tick"] = (s.us // 10_000_000) * 10
    s = s.sort_values(["us", "value"])
    tv = {(r.instance, r.metric, r.lt, r.tick): (r.value, r.lab)
          for r in s.groupby(["instance", "metric", "lt", "tick"]).tail(1).itertuples()}
    ser = {}
    for (i, m, l, t), (v, lab) in tv.items():
        ser.setdefault((i, m, l), {})[t] = (v, lab)
    rates = {}
    for (i, m, l), pts in ser.items():
        if m not in ("jvm_gc_collection_seconds_sum", "process_cpu_seconds_total"):
            continue
        for t in pts:
            w = sorted((tt, pts[tt][0]) for tt in pts if t - 60 < tt <= t)
            if len(w) >= 2:
                inc = sum((b if b < a else b - a) for (_, a), (_, b) in zip(w, w[1:]))
                rates[(i, m, l, t)] = (inc / (w[-1][0] - w[0][0]), pts[t][1])

    def hold(vals, thr, hs):
        out, by = {}, {}
        for (se, t), x in vals.items():
            by.setdefault(se, {})[t] = x
        for se, pts in by.items():
            run = None
            for t in sorted(pts):
                if pts[t][0] > thr:
                    if run is None or (t - 10) not in pts or not pts[t - 10][0] > thr:
                        run = t
                    out[(pts[t][2], pts[t][1], t)] = (pts[t][0], "firing" if t - run >= hs else "pending", run)
        return out

    sp = lambda i: isinstance(svc.get(i), str) and svc[i].startswith("spark")
    mem = {}
    for (i, m, l, t), (v, lab) in tv.items():
        if m == "jvm_memory_bytes_used" and sp(i):
            mx = tv.get((i, "jvm_memory_bytes_max", l, t))
            if mx and mx[0] != 0:
                mem[((i, l), t)] = (v / mx[0], lab.get("area"), i)
    return rates, {
        "alert_latency": hold({((i, l), t): (v, lab.get("request"), i) for (i, m, l, t), (v, lab) in tv.items()
                               if m == "kafka_request_latency_ms"}, 100, 60),
        "alert_memory": hold(mem, 0.85, 120),
        "alert_gc": hold({((i, l), t): (v, lab.get("gc"), i) for (i, m, l, t), (v, lab) in rates.items()
                          if m == "jvm_gc_collection_seconds_sum" and sp(i)}, 0.10, 60),
        "alert_cpu": hold({((i, l), t): (v, None, i) for (i, m, l, t), (v, lab) in rates.items()
                           if m == "process_cpu_seconds_total" and sp(i)}, 0.8, 120),
    }


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rates_and_alerts_match_brute_force(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    rates, states = _brute_states(d)
    ep = lambda x: int(pd.Timestamp(x).tz_localize("UTC").timestamp())
    got = {(r.instance, r.metric, r.labels_text, ep(r.tick)): r.rate for r in monitor.metric_rate(spark, d).collect()}
    assert set(got) == set(rates)
    assert all(math.isclose(got[k], rates[k][0], rel_tol=1e-9, abs_tol=1e-12) for k in got)
    for name, exp in states.items():
        got = {(r.instance, r.detail, ep(r.tick)): (r.value, r.state, ep(r.active_since))
               for r in getattr(monitor, name)(spark, d).collect()}
        assert set(got) == set(exp), name
        for k, (v, st, since) in exp.items():
            assert math.isclose(got[k][0], v, rel_tol=1e-9) and got[k][1:] == (st, since), (name, k)


def test_health_and_availability_are_consistent(spark, sf001):
    health = monitor.health_status(spark, sf001).collect()
    jobs = {r.job: r for r in monitor.job_up_counts(spark, sf001).collect()}
    assert sum(j.targets for j in jobs.values()) == len(health)
    assert sum(j.up_targets for j in jobs.values()) == sum(h.is_up for h in health)
    for r in monitor.target_availability_hourly(spark, sf001).collect():
        assert r.up_ticks + r.down_ticks + r.missing_ticks == 360
    for g in monitor.series_gaps(spark, sf001).collect():
        assert g.ticks == (g.gap_end - g.gap_start).total_seconds() / 10 + 1
        assert 0 <= g.down_ticks <= g.ticks


def test_quantiles_within_rank_tolerance(spark, sf001):
    s = pq.read_table(f"{sf001}/metric_samples.parquet").to_pandas()
    s = s[(s.metric == "kafka_request_latency_ms") & ~s.value.isna()]
    s = s.loc[s.astype({"labels": str}).drop_duplicates().index]
    s["request"] = s.labels.apply(lambda m: dict(m).get("request"))
    s["hour"] = s.ts.apply(lambda x: pd.Timestamp(x).floor("h").tz_localize(None) if pd.Timestamp(x).tzinfo is None
                           else pd.Timestamp(x).tz_convert("UTC").floor("h").tz_localize(None))
    for r in monitor.latency_quantiles_approx(spark, sf001).collect():
        vals = sorted(s[(s.instance == r.instance) & (s.request == r.request) & (s.hour == pd.Timestamp(r.hour))].value)
        n = len(vals)
        assert r.samples == n
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_monitor_run_writes_notices_from_kept_alerts(spark, sf001):
    notices = monitor.monitor_alert_notices(spark, sf001).collect()
    groups = {(r.alertname, r.tick) for r in monitor.alert_group(spark, sf001).collect()}
    assert all((r.alertname, r.tick) in groups for r in notices)
    assert {r.reason for r in notices} <= {"new", "changed", "repeat"}
