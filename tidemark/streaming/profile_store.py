"""Streaming store job: read the profile topic, gate each micro-batch, upsert
valid rows into the keyed table, and record per-batch counters and rejects.

Exactly-once on plain files comes from two things: the checkpoint records
source progress and commits a batch only after ``foreachBatch`` returns, and
every write of a batch overwrites that batch id's folder, so a replay after a
crash leaves the same files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import keyed, stream_rules
from tidemark.presets import PROFILE_FIELDS
from tidemark.sources.messages import read_message_stream
from tidemark.sources.store import ProfileStore
from tidemark.streaming.positions import TakenMessages

log = logging.getLogger(__name__)

RAISE = "raise"
QUARANTINE = "quarantine"


@dataclass
class BatchGate:
    """The per-batch function given to ``foreachBatch``.

    ``on_error`` is ``"raise"`` (default: the query stops, and a restart
    replays the batch because its commit was never written) or
    ``"quarantine"`` (the batch's rows are written to ``failed`` with the
    error text and the stream continues). ``before_table_write`` and
    ``after_table_write`` are optional hooks, for example to inject faults.
    """

    store: ProfileStore
    on_error: str = RAISE
    before_table_write: Callable[[int], None] | None = None
    after_table_write: Callable[[int], None] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self._process(batch, batch_id)
        except Exception as exc:
            log.error("profile batch %s failed: %s", batch_id, exc)
            if self.on_error != QUARANTINE:
                raise
            failed = batch.select(
                "topic", "partition", "offset", "timestamp",
                F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
                F.lit(f"{type(exc).__name__}: {exc}").alias("error"),
            )
            self.store.write_batch("failed", failed, batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        taken = TakenMessages(self.store.spark, self.store.path("positions"))
        positions = taken.new(batch, batch_id, self.store.failed_batches())
        decoded = stream_rules.decode_profiles(
            positions.select("partition", "offset", "timestamp", "value",
                             F.make_valid_utf8(F.col("value").cast("string")).alias("payload")),
            keep=("partition", "offset", "timestamp", "payload"),
        )
        flagged = stream_rules.with_gate_flags(decoded).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counters = stream_rules.gate_metrics(flagged).first().asDict()
            log.info("profile batch %s: %s", batch_id, counters)
            self.store.write_batch("metrics", self.store.spark.createDataFrame([counters]), batch_id)
            if counters["invalid_records"]:
                log.warning("profile batch %s: %s rejected messages", batch_id, counters["invalid_records"])
                rejects = flagged.filter(~F.col("is_valid")).select(
                    "partition", "offset", "timestamp", "payload",
                    stream_rules.failed_rules(flagged).alias("failed_rules"),
                )
                self.store.write_batch("quarantine", rejects, batch_id)
            if counters["valid_records"]:
                if self.before_table_write:
                    self.before_table_write(batch_id)
                latest = keyed.latest_per_key(flagged.filter(F.col("is_valid")))
                self.store.write_batch("deltas", latest, batch_id)
                if self.after_table_write:
                    self.after_table_write(batch_id)
        finally:
            flagged.unpersist()


@dataclass
class ConnectorGate:
    """Per-batch function that appends valid profiles to an external table through a data source connector.

    ``fmt`` and ``options`` are the connector's. A failed write stops the
    query, and the restart writes the batch again: no row is lost, but a
    target without a key can hold rows of the first attempt twice.
    ``positions`` is where the messages already taken are kept.
    """

    spark: SparkSession
    fmt: str
    options: dict[str, str]
    positions: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        messages = TakenMessages(self.spark, self.positions).new(batch, batch_id)
        flagged = stream_rules.with_gate_flags(stream_rules.decode_profiles(messages.select("value"), keep=()))
        valid = flagged.filter("is_valid").select(*PROFILE_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not valid.isEmpty():
                valid.write.format(self.fmt).options(**self.options).mode("append").save()
        finally:
            valid.unpersist()


def start_profile_store(
    spark: SparkSession,
    source: str,
    store: ProfileStore | None,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    max_per_trigger: int | None = None,
    available_now: bool = True,
    gate: BatchGate | ConnectorGate | None = None,
):
    """Start the streaming store job; returns the ``StreamingQuery``. ``store`` is for the default gate.

    ``available_now`` processes what is available and stops (a scheduled
    run); otherwise the query keeps running on the default trigger.
    """
    messages = read_message_stream(spark, source, fmt=fmt, max_per_trigger=max_per_trigger)
    writer = messages.writeStream.foreachBatch(gate or BatchGate(store)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def gate_metrics_total(store: ProfileStore) -> DataFrame:
    """Counters summed over all recorded batches (a replayed batch counts once)."""
    per_batch = store.read_part("metrics")
    names = ["total_records", "valid_records", "invalid_records", "required_fields", "email_format",
             "date_format", "gender_values", "username_length"]
    return per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names])
