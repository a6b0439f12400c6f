"""Explicit schemas of the landed tables, so no read ever infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.presets import PROFILE_FIELDS, TABLE_COLUMNS

API_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PROFILE_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STORED_PROFILES = T.StructType([T.StructField(c, T.StringType()) for c in TABLE_COLUMNS])

# The message payload: 11 text fields.
PROFILE_VALUE = T.StructType([T.StructField(c, T.StringType()) for c in PROFILE_FIELDS])

SCRAPE_TARGETS = T.StructType([
    T.StructField("instance", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("scrape_interval_s", T.IntegerType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

JMX_READINGS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("bean", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

PUSHED_ALERTS = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("alertname", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("dev", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("starts_at", T.TimestampType()),
    T.StructField("ends_at", T.TimestampType()),
    T.StructField("summary", T.StringType()),
    T.StructField("description", T.StringType()),
])

TABLES = {
    "api_pages": API_PAGES,
    "profile_messages": PROFILE_MESSAGES,
    "stored_profiles": STORED_PROFILES,
    "scrape_targets": SCRAPE_TARGETS,
    "metric_samples": METRIC_SAMPLES,
    "jmx_readings": JMX_READINGS,
    "pushed_alerts": PUSHED_ALERTS,
}
