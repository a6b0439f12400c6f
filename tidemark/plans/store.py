"""Jobs of the keyed profile store run as real Structured Streaming queries over
the landed topic, with a checkpoint and idempotent per-batch writes.

Each job creates a fresh store and checkpoint under the session's shared
folder, seeds the table with ``stored_profiles`` from ``tables_dir``, streams
``profile_messages`` from the earliest offset and returns the resulting table.
"""

from __future__ import annotations

import math
import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.presets import PROFILE_FIELDS, PROFILE_TOPIC
from tidemark.schemas import PROFILE_MESSAGES
from tidemark.sources.store import ProfileStore
from tidemark.sources.tables import read_table, table_path
from tidemark.plans import profiles
from tidemark.streaming.delivery import lay_out
from tidemark.streaming.profile_store import BatchGate, ConnectorGate, gate_metrics_total, start_profile_store

#: Messages in a file of a topic that is landed day by day.
MESSAGES_PER_FILE = 1_000_000
#: Messages in a file of a topic of which a micro-batch takes many files, so that several tasks read it.
MESSAGES_PER_SMALL_FILE = 100_000


def _new_store(spark: SparkSession, tables_dir: str) -> tuple[ProfileStore, str]:
    root = new_run_dir(spark, "profile-store")
    store = ProfileStore(spark, os.path.join(root, "table"), table=f"created_users_{os.path.basename(root)}")
    store.bootstrap(read_table(spark, tables_dir, "stored_profiles"))
    return store, os.path.join(root, "checkpoint")


def _stream(spark: SparkSession, tables_dir: str, store: ProfileStore, checkpoint: str, gate: BatchGate | None = None) -> None:
    query = start_profile_store(spark, table_path(tables_dir, "profile_messages"), store, checkpoint, gate=gate)
    query.awaitTermination()


def store_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap the keyed table twice over an existing table; its rows stay unchanged."""
    store, _ = _new_store(spark, tables_dir)
    store.bootstrap()
    return spark.table(store.qualified_name)


def stream_profiles_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all messages through the gate into the keyed table; return the final table."""
    store, checkpoint = _new_store(spark, tables_dir)
    _stream(spark, tables_dir, store, checkpoint)
    return store.current()


def stream_topic_to_store(spark: SparkSession, tables_dir: str, messages: str) -> DataFrame:
    """Stream a landed topic into a new store that starts from the stored profiles; return the final table."""
    store, checkpoint = _new_store(spark, tables_dir)
    start_profile_store(spark, messages, store, checkpoint).awaitTermination()
    return store.current()


class _FailOnce:
    """Raise once for the given batch id (a fault injected to exercise recovery)."""

    def __init__(self, batch_id: int) -> None:
        self.batch_id = batch_id
        self.fired = False

    def __call__(self, batch_id: int) -> None:
        if batch_id == self.batch_id and not self.fired:
            self.fired = True
            raise RuntimeError(f"injected failure in batch {batch_id}")


def _stream_until_injected(spark: SparkSession, tables_dir: str, store: ProfileStore, checkpoint: str, gate: BatchGate) -> None:
    """Run the store job into its injected failure; any other error is raised."""
    try:
        _stream(spark, tables_dir, store, checkpoint, gate)
    except StreamingQueryException as error:
        if "injected failure" not in str(error):
            raise


def stream_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crash after the first batch's table write but before its commit, restart, and finish.

    The restarted query replays the uncommitted batch, whose writes overwrite
    the same batch folders, so the final table equals an uninterrupted run.
    """
    store, checkpoint = _new_store(spark, tables_dir)
    crash = BatchGate(store, after_table_write=_FailOnce(0))
    _stream_until_injected(spark, tables_dir, store, checkpoint, crash)
    _stream(spark, tables_dir, store, checkpoint)
    return store.current()


def stream_batch_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fail the first batch's table write once under the default policy, restart, and finish.

    The failing query stops without committing the batch; the restart
    replays it, so no row is lost and the table equals the uninterrupted run.
    """
    store, checkpoint = _new_store(spark, tables_dir)
    failing = BatchGate(store, before_table_write=_FailOnce(0))
    _stream_until_injected(spark, tables_dir, store, checkpoint, failing)
    _stream(spark, tables_dir, store, checkpoint)
    return store.current()


def store_compaction(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Stream the messages in up to ``batches`` micro-batches, fold the table after each, and return the last snapshot.

    A row has the position of the message it came from; a row that no message
    has replaced has none.
    """
    store, checkpoint = _new_store(spark, tables_dir)
    messages, topic = read_table(spark, tables_dir, "profile_messages"), os.path.join(store.root, "topic")
    lay_out(messages, topic, min(messages.count() // batches + 1, MESSAGES_PER_SMALL_FILE))
    # every task that lays out messages writes files of its own, and each fold reads the whole table
    files = math.ceil(len(spark.read.schema(PROFILE_MESSAGES).parquet(topic).inputFiles()) / batches)
    gate = BatchGate(store, after_table_write=lambda batch_id: store.compact())
    start_profile_store(spark, topic, store, checkpoint, max_per_trigger=max(1, files), gate=gate).awaitTermination()
    store.compact()
    return store.snapshot()


def live_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the messages day by day and read the table by its registered name after each: users, new and changed ones."""
    store, checkpoint = _new_store(spark, tables_dir)
    day = F.to_date("timestamp")
    messages = read_table(spark, tables_dir, "profile_messages").filter(F.col("topic") == PROFILE_TOPIC)
    topic, report = os.path.join(store.root, "topic"), []
    row = F.struct(*PROFILE_FIELDS)
    for (today,) in messages.select(day.alias("day")).distinct().orderBy("day").collect():
        before = store.snapshot().select("username", row.alias("before"))
        lay_out(messages.filter(day == F.lit(today)), topic, MESSAGES_PER_FILE)
        start_profile_store(spark, topic, store, checkpoint).awaitTermination()
        now = spark.table(store.qualified_name).select("username", row.alias("now")).join(before, "username", "left")
        is_new = F.col("before").isNull()
        counts = now.agg(F.count(F.lit(1)), F.count_if(is_new), F.count_if(~is_new & ~F.col("now").eqNullSafe(F.col("before")))).first()
        report.append((today, *counts))
        store.compact()
    return spark.createDataFrame(report, "day date, users bigint, new_users bigint, changed_users bigint")


def gate_metrics_recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming store job and sum the gate counters it recorded per micro-batch."""
    store, checkpoint = _new_store(spark, tables_dir)
    _stream(spark, tables_dir, store, checkpoint)
    return gate_metrics_total(store)


def stream_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming store job and return the rejected messages it quarantined."""
    store, checkpoint = _new_store(spark, tables_dir)
    _stream(spark, tables_dir, store, checkpoint)
    rejects = store.read_part("quarantine")
    if rejects is None:
        return profiles.stream_reject_quarantine(spark, tables_dir).limit(0)
    return rejects.select("partition", "offset", "timestamp", "payload", "failed_rules")


def stream_profiles_to_connector(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                                 options: dict[str, str] | None = None) -> DataFrame:
    """Stream valid profiles into an external table through a connector, and read the table back.

    By default the target is a new Parquet table, which keeps every row.
    """
    run = new_run_dir(spark, "profile-connector")
    options = options or {"path": os.path.join(run, "target")}
    gate = ConnectorGate(spark, fmt, options, os.path.join(run, "positions"))
    start_profile_store(spark, table_path(tables_dir, "profile_messages"), None, os.path.join(run, "checkpoint"), gate=gate).awaitTermination()
    return spark.read.format(fmt).options(**options).load().select(*PROFILE_FIELDS)
