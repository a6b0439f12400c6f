"""Monitoring jobs: metric samples become tick values, rates, health and
availability reports, and alerts that are inhibited, grouped and turned into
notices; broker bean readings become named samples.

Jobs read ``metric_samples``, ``scrape_targets``, ``pushed_alerts`` and
``jmx_readings`` from ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.functions.text import full_match
from tidemark.operators import alerts, jmx, series
from tidemark.presets import ALERT_RULES, ALERT_RULES_BY_NAME, BACKTEST_HOLDS, BACKTEST_THRESHOLDS, COUNTER_METRICS
from tidemark.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def _targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scrape_targets")


# ------------------------------------------------------------------ series


def tick_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per series and 10-second tick."""
    return series.tick_values(_samples(spark, tables_dir)).select("instance", "metric", "labels_text", "tick", "value")


def metric_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second rate of each counter series over the trailing minute."""
    return series.counter_rates(_samples(spark, tables_dir)).select("instance", "metric", "labels_text", "tick", "rate")


def metric_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JVM memory used over maximum per instance, area and tick."""
    return series.memory_ratio(_samples(spark, tables_dir)).select(
        "instance", F.col("label_area").alias("area"), "tick", "ratio"
    )


def metric_select(spark: SparkSession, tables_dir: str, metric: str = "jvm_memory_bytes_used",
                  service_pattern: str = "spark.*") -> DataFrame:
    """Samples of one metric whose service fully matches a pattern (an alert rule's selector)."""
    d = series.distinct_samples(_samples(spark, tables_dir).filter(F.col("metric") == metric))
    tagged = series.with_targets(d, _targets(spark, tables_dir))
    return tagged.filter(F.coalesce(full_match(F.col("service"), service_pattern), F.lit(False))).select(
        "ts", "instance", "service", "labels_text", "value"
    )


def metric_target_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct sample tagged with its target's job and service."""
    d = series.distinct_samples(_samples(spark, tables_dir))
    return series.with_targets(d, _targets(spark, tables_dir)).select(
        "ts", "instance", "job", "service", "metric", "labels_text", "value"
    )


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter resets per counter series, with its first and last tick."""
    return series.counter_resets(series.tick_values(_samples(spark, tables_dir), COUNTER_METRICS))


def health_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: last tick with an up value and whether it is up."""
    return series.health_status(_samples(spark, tables_dir), _targets(spark, tables_dir))


def job_up_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: targets and targets up."""
    return series.job_up_counts(health_status(spark, tables_dir))


def scrape_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrape duration per target and 5-minute window."""
    return series.scrape_duration_stats(_samples(spark, tables_dir), _targets(spark, tables_dir))


def target_availability_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target and hour: up, down and missing ticks and availability."""
    return series.availability_hourly(_samples(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of each target between its first and last successful scrape."""
    return series.series_gaps(_samples(spark, tables_dir))


def sample_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target and hour: samples, late samples and the greatest arrival lag."""
    return series.arrival_lag(_samples(spark, tables_dir))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per instance, request type and hour."""
    return series.latency_quantiles(_samples(spark, tables_dir))


# ------------------------------------------------------------------ alerts


def _rule(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return alerts.alert_states(_samples(spark, tables_dir), _targets(spark, tables_dir), ALERT_RULES_BY_NAME[name])


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker request latency above 100 ms held for one minute."""
    return _rule(spark, tables_dir, "KafkaHighRequestLatency")


def alert_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark JVM memory used over max above 0.85 held for two minutes."""
    return _rule(spark, tables_dir, "SparkHighMemoryUsage")


def alert_gc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark GC time rate above 0.10 s/s held for one minute."""
    return _rule(spark, tables_dir, "SparkHighGCTime")


def alert_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark process CPU rate above 0.8 s/s held for two minutes."""
    return _rule(spark, tables_dir, "SparkHighCPUUsage")


def all_alert_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending and firing ticks of all four rules."""
    return alerts.all_alert_states(_samples(spark, tables_dir), _targets(spark, tables_dir), ALERT_RULES)


def alert_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing alerts with severity, summary and description."""
    return alerts.annotate(all_alert_states(spark, tables_dir))


def critical_alert_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged active intervals of received critical alerts."""
    return alerts.critical_intervals(read_table(spark, tables_dir, "pushed_alerts")).select(
        "alertname", "instance", "dev", "active_from", "active_to", "rows"
    )


def _kept_firing(spark: SparkSession, tables_dir: str) -> DataFrame:
    firing = all_alert_states(spark, tables_dir).filter(F.col("state") == "firing")
    return alerts.inhibit(firing, read_table(spark, tables_dir, "pushed_alerts"))


def alert_inhibit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing alerts that no active critical alert inhibits."""
    return _kept_firing(spark, tables_dir).select("alertname", "tick", "instance", "detail")


def alert_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining firing alerts grouped by alertname and tick."""
    return alerts.group_alerts(_kept_firing(spark, tables_dir))


def alert_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alert run (episode)."""
    return alerts.run_summary(all_alert_states(spark, tables_dir))


def alert_parity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where evaluated alerts and those received from the external sender disagree, per alertname and instance."""
    return alerts.parity(all_alert_states(spark, tables_dir), read_table(spark, tables_dir, "pushed_alerts"))


def alert_rule_backtest(spark: SparkSession, tables_dir: str, thresholds: dict[str, tuple[float, ...]] = BACKTEST_THRESHOLDS,
                        holds: tuple[int, ...] = BACKTEST_HOLDS) -> DataFrame:
    """How often each alert rule would have fired on all samples with other thresholds and hold times."""
    return alerts.backtest(_samples(spark, tables_dir), _targets(spark, tables_dir), thresholds, holds)


def run_monitor(spark: SparkSession, samples: DataFrame, targets: DataFrame, pushed: DataFrame,
                out_dir: str) -> dict[str, str]:
    """Evaluate the alert rules, drop inhibited alerts, group them and write notices.

    Writes ``firing`` (annotated firing alerts) and ``notices`` under ``out_dir``.
    The rule states are written once and both outputs are read from them.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("states", "firing", "notices")}
    alerts.all_alert_states(samples, targets, ALERT_RULES).write.mode("overwrite").parquet(paths["states"])
    states = spark.read.parquet(paths["states"])
    alerts.annotate(states).write.mode("overwrite").parquet(paths["firing"])
    kept = alerts.inhibit(states.filter(F.col("state") == "firing"), pushed)
    alerts.notices(kept).write.mode("overwrite").parquet(paths["notices"])
    return paths


def monitor_alert_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monitor over the tables; return the notices as written."""
    paths = run_monitor(
        spark, _samples(spark, tables_dir), _targets(spark, tables_dir),
        read_table(spark, tables_dir, "pushed_alerts"), new_run_dir(spark, "monitor"),
    )
    return spark.read.parquet(paths["notices"])


# ------------------------------------------------------------------ bean export


def metric_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bean readings from the allowed management domains."""
    return jmx.allowlisted(read_table(spark, tables_dir, "jmx_readings"))


def metric_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each allowed bean with its exported metric name and rule number."""
    return jmx.metric_names(read_table(spark, tables_dir, "jmx_readings"))


def jmx_metric_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed bean readings as named metric samples, written to the metric table."""
    out = os.path.join(new_run_dir(spark, "jmx"), "samples")
    jmx.export(read_table(spark, tables_dir, "jmx_readings")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
