"""Rule and alert presets.

Every operator takes these as parameters; the values below are the defaults
that define the profile flow and the monitoring rules.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 11 flat profile columns, in message and table order.
PROFILE_FIELDS = (
    "first_name", "last_name", "gender", "address", "post_code", "email",
    "username", "dob", "registered_date", "phone", "picture",
)

# The keyed table's column order: the key first, then the other ten columns.
TABLE_COLUMNS = (
    "username", "first_name", "last_name", "gender", "address", "post_code",
    "email", "dob", "registered_date", "phone", "picture",
)
NON_KEY_COLUMNS = tuple(c for c in TABLE_COLUMNS if c != "username")

# Fields that must be present and non-empty.
REQUIRED_FIELDS = ("username", "email", "first_name", "last_name", "registered_date")

# Shape of an e-mail address and of a registration timestamp (shape only, no
# calendar check; the '.' before the milliseconds is any one character).
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
DATE_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}.\d{3}Z"

# Allowed gender values, case-sensitive, in message order.
GENDER_VALUES = ("male", "female", "other")

# Inclusive username length bounds in code points.
USERNAME_MIN_LENGTH = 3
USERNAME_MAX_LENGTH = 30

# Fields that may hold a JSON integer or boolean besides a string on ingest.
INTEGER_OR_STRING_FIELDS = ("post_code",)

# Topic that carries profile messages.
PROFILE_TOPIC = "user_profile_stream"

# Size of a page requested from the profile API.
REQUESTED_PAGE_SIZE = 100

# Nested paths of each flat field inside one API result (address is built
# from several location parts, see ADDRESS_PARTS).
RESULT_PATHS = {
    "first_name": "$.name.first",
    "last_name": "$.name.last",
    "gender": "$.gender",
    "post_code": "$.location.postcode",
    "email": "$.email",
    "username": "$.login.username",
    "dob": "$.dob.date",
    "registered_date": "$.registered.date",
    "phone": "$.phone",
    "picture": "$.picture.medium",
}

# Location parts of the one-line address, in print order:
# '<number> <street>, <city>, <state>, <country>'.
ADDRESS_PARTS = (
    "$.location.street.number", "$.location.street.name", "$.location.city",
    "$.location.state", "$.location.country",
)

# ---------------------------------------------------------------- monitoring

# Scrape and rule evaluation interval in seconds.
TICK_SECONDS = 10

# Counters whose per-second rate is computed.
COUNTER_METRICS = ("jvm_gc_collection_seconds_sum", "process_cpu_seconds_total")

# Trailing window of a rate, in seconds.
RATE_WINDOW_SECONDS = 60

# Management domains kept by the bean exporter.
EXPORTED_DOMAINS = ("kafka.server", "kafka.controller", "kafka.network", "kafka.log", "java.lang")


@dataclass(frozen=True)
class AlertRule:
    """One threshold alert: a series source, a strict threshold and a hold time."""

    name: str
    source: str  # "value" of one metric, "ratio" of used/max, or "rate" of a counter
    metric: str
    threshold: float
    hold_seconds: int
    detail_label: str | None
    service_pattern: str | None
    summary: str
    description: str  # '{s}' is replaced by the service name
    severity: str = "warning"


# The four alert rules with their annotations.
ALERT_RULES = (
    AlertRule(
        name="KafkaHighRequestLatency", source="value", metric="kafka_request_latency_ms",
        threshold=100.0, hold_seconds=60, detail_label="request", service_pattern=None,
        summary="High Request latency in Kafka",
        description="Request latency is above 100ms for more than 1m",
    ),
    AlertRule(
        name="SparkHighMemoryUsage", source="ratio", metric="jvm_memory_bytes_used",
        threshold=0.85, hold_seconds=120, detail_label="area", service_pattern="spark.*",
        summary="High Memory Usage in Spark",
        description="Spark JVM memory usage is above 85% for more than 2m on {s}",
    ),
    AlertRule(
        name="SparkHighGCTime", source="rate", metric="jvm_gc_collection_seconds_sum",
        threshold=0.10, hold_seconds=60, detail_label="gc", service_pattern="spark.*",
        summary="High Garbage Collection Time in Spark",
        description="Spark is spending more than 10% of time in GC on {s}",
    ),
    AlertRule(
        name="SparkHighCPUUsage", source="rate", metric="process_cpu_seconds_total",
        threshold=0.8, hold_seconds=120, detail_label=None, service_pattern="spark.*",
        summary="High CPU Usage in Spark",
        description="Spark service {s} has high CPU utilization for more than 2m",
    ),
)

ALERT_RULES_BY_NAME = {r.name: r for r in ALERT_RULES}

# Thresholds and hold times in seconds that a backtest of the alert rules tries.
BACKTEST_THRESHOLDS = {
    "KafkaHighRequestLatency": (80, 90, 100, 110, 120),
    "SparkHighMemoryUsage": (0.75, 0.8, 0.85, 0.9, 0.95),
    "SparkHighGCTime": (0.05, 0.075, 0.1, 0.125, 0.15),
    "SparkHighCPUUsage": (0.6, 0.7, 0.8, 0.9, 1),
}
BACKTEST_HOLDS = (0, 30, 60, 120, 180)

# Notice timing of the alert router, in seconds.
GROUP_WAIT_SECONDS = 10
REPEAT_INTERVAL_SECONDS = 3600
RESOLVE_TIMEOUT_SECONDS = 300

# A received critical alert without an end stays active this long after receipt.
CRITICAL_DEFAULT_SECONDS = 300
