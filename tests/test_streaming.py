import os

import pyarrow.parquet as pq
import pytest

from tidemark.plans import monitor, profiles
from tidemark.sources.store import ProfileStore
from tidemark.streaming import message_windows
from tidemark.streaming.profile_store import QUARANTINE, BatchGate, gate_metrics_total, start_profile_store


def _split(src_file: str, out_dir: str, parts: int) -> None:
    """Land one table as several files in its stored order, one file per micro-batch."""
    os.makedirs(out_dir)
    t = pq.read_table(src_file)
    n = t.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def _norm(rows):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)


class _FailOnce:
    def __init__(self, batch_id):
        self.batch_id, self.fired = batch_id, False

    def __call__(self, batch_id):
        if batch_id == self.batch_id and not self.fired:
            self.fired = True
            raise RuntimeError("injected")


@pytest.fixture(scope="module")
def landed(sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    _split(f"{sf001}/profile_messages.parquet", os.path.join(root, "messages"), 5)
    _split(f"{sf001}/metric_samples.parquet", os.path.join(root, "samples"), 6)
    return root


def _store(spark, sf001, root):
    store = ProfileStore(spark, os.path.join(root, "table"), table="t_" + os.path.basename(root).replace("-", "_"))
    store.bootstrap(spark.read.parquet(f"{sf001}/stored_profiles.parquet"))
    return store


def test_multi_batch_stream_equals_batch_upsert(spark, sf001, landed, scratch):
    store = _store(spark, sf001, scratch)
    q = start_profile_store(spark, os.path.join(landed, "messages"), store, os.path.join(scratch, "ckpt"), max_per_trigger=1)
    q.awaitTermination()
    expected = _norm(profiles.stored_with_messages(spark, sf001).collect())
    assert _norm(store.current().collect()) == expected
    assert store.read_part("metrics").select("batch_id").distinct().count() == 5
    totals = gate_metrics_total(store).first()
    assert totals.total_records == profiles.gate_metrics(spark, sf001).first().total_records
    # Folding the deltas into a snapshot does not change the table.
    store.compact()
    assert _norm(store.current().collect()) == expected


def test_restart_after_write_before_commit_gives_same_table(spark, sf001, landed, scratch):
    store = _store(spark, sf001, scratch)
    ckpt = os.path.join(scratch, "ckpt")
    src = os.path.join(landed, "messages")
    crash = BatchGate(store, after_table_write=_FailOnce(2))
    q = start_profile_store(spark, src, store, ckpt, max_per_trigger=1, gate=crash)
    with pytest.raises(Exception):
        q.awaitTermination()
    q = start_profile_store(spark, src, store, ckpt, max_per_trigger=1)
    q.awaitTermination()
    assert _norm(store.current().collect()) == _norm(profiles.stored_with_messages(spark, sf001).collect())
    totals = gate_metrics_total(store).first()
    assert totals.total_records == profiles.gate_metrics(spark, sf001).first().total_records


def test_quarantine_policy_sets_failed_batch_aside(spark, sf001, landed, scratch):
    store = _store(spark, sf001, scratch)
    gate = BatchGate(store, on_error=QUARANTINE, before_table_write=_FailOnce(1))
    q = start_profile_store(spark, os.path.join(landed, "messages"), store, os.path.join(scratch, "ckpt"),
                            max_per_trigger=1, gate=gate)
    q.awaitTermination()
    failed = store.read_part("failed")
    assert failed.select("batch_id").distinct().collect()[0].batch_id == 1
    assert failed.filter("error like '%injected%'").count() == failed.count() > 0
    # Every other batch reached the table.
    assert store.read_part("deltas").select("batch_id").distinct().count() == 4


def test_window_counts_stream_equals_batch(spark, sf001, landed, scratch):
    out = os.path.join(scratch, "w")
    q = message_windows.start_window_counts(spark, os.path.join(landed, "messages"), out,
                                            os.path.join(scratch, "wc"), max_per_trigger=1)
    q.awaitTermination()
    got = _norm(message_windows.read_window_counts(spark, out).collect())
    assert got == _norm(profiles.windowed_message_counts_batch(spark, sf001).collect())


def test_notice_stream_equals_batch_notices(spark, sf001, landed, scratch):
    from tidemark.streaming import notices

    targets = spark.read.parquet(f"{sf001}/scrape_targets.parquet")
    got = notices.run_alert_notices(spark, os.path.join(landed, "samples"), f"{sf001}/pushed_alerts.parquet", targets, scratch,
                                    max_per_trigger=1)
    norm = lambda rows: sorted((r.alertname, r.tick, tuple(r.members), r.reason) for r in rows)
    assert norm(got.collect()) == norm(monitor.monitor_alert_notices(spark, sf001).collect())


def test_scrape_stats_stream_equals_batch(spark, sf001, landed, scratch):
    from tidemark.streaming import scrape_stats

    out = os.path.join(scratch, "p")
    q = scrape_stats.start_scrape_stats(spark, os.path.join(landed, "samples"), out, os.path.join(scratch, "c"),
                                        max_per_trigger=1)
    q.awaitTermination()
    targets = spark.read.parquet(f"{sf001}/scrape_targets.parquet")
    got = _norm(scrape_stats.read_scrape_stats(spark, out, targets).collect())
    assert got == _norm(monitor.scrape_duration_stats(spark, sf001).collect())


def test_repeated_and_late_messages_count_once(spark, sf001, scratch):
    src = os.path.join(scratch, "messages")
    _split(f"{sf001}/profile_messages.parquet", src, 4)
    # The newest part arrives first, and one part arrives again at the end.
    for i, name in enumerate(["part-003", "part-002", "part-001", "part-000"]):
        os.utime(os.path.join(src, f"{name}.parquet"), (1000 + i, 1000 + i))
    pq.write_table(pq.read_table(os.path.join(src, "part-003.parquet")), os.path.join(src, "part-again.parquet"))
    out = os.path.join(scratch, "w")
    message_windows.start_window_counts(spark, src, out, os.path.join(scratch, "wc"), max_per_trigger=1).awaitTermination()
    assert _norm(message_windows.read_window_counts(spark, out).collect()) == _norm(profiles.windowed_message_counts_batch(spark, sf001).collect())
    store = _store(spark, sf001, os.path.join(scratch, "store"))
    start_profile_store(spark, src, store, os.path.join(scratch, "sc"), max_per_trigger=1).awaitTermination()
    assert gate_metrics_total(store).collect() == profiles.gate_metrics(spark, sf001).collect()
    assert store.read_part("quarantine").count() == profiles.stream_reject_quarantine(spark, sf001).count()


def test_connector_gets_every_valid_message(spark, sf001):
    from tidemark.plans.store import stream_profiles_to_connector
    from tidemark.presets import PROFILE_FIELDS

    expected = profiles.gate_split(spark, sf001).filter("is_valid").select(*PROFILE_FIELDS)
    key = lambda r: tuple((x is not None, x or "") for x in r)
    assert sorted(stream_profiles_to_connector(spark, sf001).collect(), key=key) == sorted(expected.collect(), key=key)
