"""Checks on physical plans: one JSON parse, no Python in stateless rules, pushed-down scans."""

from tidemark.operators import stream_rules
from tidemark.plans import monitor, profiles
from tidemark.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gate_parses_each_payload_once_and_stays_in_the_jvm(spark, sf001):
    msgs = read_table(spark, sf001, "profile_messages").select("partition", "offset", "value")
    flagged = stream_rules.with_gate_flags(stream_rules.decode_profiles(msgs, keep=("partition", "offset")))
    valid = flagged.filter("is_valid").filter("email_ok")
    plan = _plan(valid)
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_topic_scan_prunes_columns_and_pushes_topic_filter(spark, sf001):
    plan = _plan(profiles.gate_metrics(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user_profile_stream)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_alert_evaluation_scans_samples_once(spark, sf001):
    plan = _plan(monitor.all_alert_states(spark, sf001))
    assert plan.count("FileScan parquet") == 2  # samples and targets
