"""Grouped alert notices produced continuously from the sample stream.

The stateful alert evaluation (``metric_state``) emits revisable alert rows.
A tick's alert states are final once the tick lies before the evaluation's
ignore horizon (the watermark minus two rate windows), so each micro-batch
finalizes the ticks that crossed the horizon since the previous batch:
firing rows are inhibited by the received critical alerts, grouped per alert
name and tick, and scanned in order per alert name, continuing each group's
session and last notice from the previous batch. That per-alertname state is
a small table written per batch id, so a replayed batch recomputes the same
notices. When an available-now run ends, the remaining ticks are flushed.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.shipping import ship_by_value
from tidemark.operators import alerts
from tidemark.presets import (
    ALERT_RULES, GROUP_WAIT_SECONDS, RATE_WINDOW_SECONDS, REPEAT_INTERVAL_SECONDS, RESOLVE_TIMEOUT_SECONDS,
)
from tidemark.schemas import PUSHED_ALERTS
from tidemark.sources.tables import read_if_there, stream_table
from tidemark.streaming import metric_state

_STATE_COLUMNS = ["alertname", "session_start", "last_fire", "last_notice", "last_members"]
_SCAN_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("alertname", T.StringType()),
    T.StructField("tick", T.LongType()),
    T.StructField("members", T.ArrayType(T.StringType())),
    T.StructField("reason", T.StringType()),
    T.StructField("session_start", T.LongType()),
    T.StructField("last_fire", T.LongType()),
    T.StructField("last_notice", T.LongType()),
    T.StructField("last_members", T.ArrayType(T.StringType())),
])
_STATE_SCHEMA = T.StructType([_SCAN_OUT[c] for c in _STATE_COLUMNS])
_BATCH = T.StructField("batch_id", T.IntegerType())
_META_SCHEMA = T.StructType([T.StructField("horizon", T.LongType()), T.StructField("max_tick", T.LongType()), _BATCH])
_ROWS_SCHEMA = T.StructType([*metric_state._OUT.fields, _BATCH])


def _scan(alertname: str, ticks: pd.DataFrame, state: pd.DataFrame, wait: int, repeat: int,
          timeout: int) -> pd.DataFrame:
    """Continue one alert name's sessions and notices over its final ticks in order."""
    start = last_fire = last_notice = None
    last_members = None
    if len(state):
        s = state.iloc[0]
        start = None if pd.isna(s["session_start"]) else int(s["session_start"])
        last_fire = None if pd.isna(s["last_fire"]) else int(s["last_fire"])
        last_notice = None if pd.isna(s["last_notice"]) else int(s["last_notice"])
        last_members = None if s["last_members"] is None else tuple(s["last_members"])
    out = []
    for t, members in sorted(zip(ticks["t"].astype("int64"), ticks["members"]), key=lambda x: x[0]):
        t = int(t)
        m = tuple(members)
        if last_fire is None or t - last_fire > timeout:
            start, last_notice, last_members = t, None, None
        last_fire = t
        reason = None
        if last_notice is None:
            if t - start >= wait:
                reason = "new"
        elif m != last_members:
            reason = "changed"
        elif t - last_notice >= repeat:
            reason = "repeat"
        if reason is not None:
            out.append(("notice", alertname, t, list(m), reason, None, None, None, None))
            last_notice = t
            last_members = m
    out.append(("state", alertname, None, None, None, start, last_fire, last_notice,
                None if last_members is None else list(last_members)))
    return pd.DataFrame(out, columns=[f.name for f in _SCAN_OUT.fields])


class NoticeStep:
    """Finalize ticks and emit notices for one micro-batch of alert rows."""

    def __init__(self, spark: SparkSession, out_dir: str, pushed_dir: str, lateness_s: int,
                 wait: int = GROUP_WAIT_SECONDS, repeat: int = REPEAT_INTERVAL_SECONDS,
                 timeout: int = RESOLVE_TIMEOUT_SECONDS) -> None:
        self.spark = spark
        self.out_dir = out_dir
        self.pushed_dir = pushed_dir
        self.lateness_s = lateness_s
        self.wait, self.repeat, self.timeout = wait, repeat, timeout

    def _path(self, part: str) -> str:
        return os.path.join(self.out_dir, part)

    def _write(self, df: DataFrame, part: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self._path(part)))

    def _previous(self, batch_id: int) -> tuple[DataFrame | None, int | None, int | None]:
        """State table, horizon and max tick recorded by the latest batch before ``batch_id``."""
        meta = read_if_there(self.spark, self._path("meta"))
        if meta is None:
            return None, None, None
        meta = meta.filter(F.col("batch_id") < batch_id)
        last = meta.orderBy(F.col("batch_id").desc()).first()
        if last is None:
            return None, None, None
        state = (self.spark.read.schema(T.StructType([*_STATE_SCHEMA.fields, _BATCH]))
                 .parquet(self._path("state")).filter(F.col("batch_id") == last.batch_id))
        return state.drop("batch_id"), last.horizon, last.max_tick

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, "rows", batch_id)
        batch_max = batch.agg(F.max("tick")).first()[0]
        self.finalize(batch_id, batch_max)

    def finalize(self, batch_id: int, batch_max: int | None, flush: bool = False) -> None:
        spark = self.spark
        state, lo, max_tick = self._previous(batch_id)
        if batch_max is not None:
            max_tick = batch_max if max_tick is None else max(max_tick, batch_max)
        if flush:
            hi = None
        elif max_tick is None:
            hi = lo
        else:
            hi = max_tick - self.lateness_s - 2 * RATE_WINDOW_SECONDS
            hi = hi if lo is None else max(hi, lo)
        if state is None:
            state = spark.createDataFrame([], _STATE_SCHEMA)
        rows = spark.read.schema(_ROWS_SCHEMA).parquet(self._path("rows")).filter(F.col("batch_id") <= batch_id)
        if lo is not None:
            rows = rows.filter(F.col("tick") >= lo)
        if hi is not None:
            rows = rows.filter(F.col("tick") < hi)
        keys = ["alertname", "instance", "metric", "labels_text", "tick"]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct("detail", "state"), "batch_id").alias("_r")).select(
            *keys, "_r.*")
        firing = latest.filter(F.col("state") == "firing").select(
            "alertname", F.timestamp_seconds("tick").alias("tick"), "instance", "detail")
        pushed = spark.read.schema(PUSHED_ALERTS).parquet(self.pushed_dir)
        kept = alerts.inhibit(firing, pushed)
        members = F.sort_array(F.collect_set(F.concat(F.col("instance"), F.lit("|"), F.coalesce(F.col("detail"), F.lit("")))))
        per_tick = kept.groupBy("alertname", "tick").agg(members.alias("members")).select(
            "alertname", F.unix_seconds("tick").alias("t"), "members")
        wait, repeat, timeout = self.wait, self.repeat, self.timeout

        def scan(key, ticks: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
            return _scan(key[0], ticks, st, wait, repeat, timeout)

        ship_by_value(sys.modules[__name__])
        out = per_tick.groupBy("alertname").cogroup(state.groupBy("alertname")).applyInPandas(scan, _SCAN_OUT)
        out = out.persist()
        try:
            notices = out.filter(F.col("kind") == "notice").select(
                "alertname", F.timestamp_seconds("tick").alias("tick"), "members", "reason")
            self._write(notices, "notices", batch_id)
            self._write(out.filter(F.col("kind") == "state").select(*_STATE_COLUMNS), "state", batch_id)
        finally:
            out.unpersist()
        meta = spark.createDataFrame([(hi, max_tick)], "horizon long, max_tick long")
        self._write(meta, "meta", batch_id)


def land_pushed_alerts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                       available_now: bool = True):
    """Stream received alerts into a table that inhibition reads."""
    received = stream_table(spark, source, PUSHED_ALERTS)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = received.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_alert_notices(spark: SparkSession, samples_source: str, pushed_source: str, targets: DataFrame,
                      run_dir: str, *, max_per_trigger: int | None = None, lateness_s: int = metric_state.LATENESS_SECONDS) -> DataFrame:
    """Run the received-alert landing and the notice stream to the end; return all notices written."""
    pushed_dir = os.path.join(run_dir, "pushed")
    q = land_pushed_alerts(spark, pushed_source, pushed_dir, os.path.join(run_dir, "pushed-checkpoint"))
    q.awaitTermination()
    step = NoticeStep(spark, os.path.join(run_dir, "notices"), pushed_dir, lateness_s)
    samples = stream_table(spark, samples_source, metric_state.METRIC_SAMPLES, max_per_trigger)
    rows = metric_state.evaluate_stream(samples, targets, ALERT_RULES, lateness_s=lateness_s)
    q = (rows.writeStream.outputMode("update").foreachBatch(step)
         .option("checkpointLocation", os.path.join(run_dir, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    meta = spark.read.schema(_META_SCHEMA).parquet(os.path.join(run_dir, "notices", "meta"))
    last = meta.agg(F.max("batch_id")).first()[0]
    step.finalize(last + 1, None, flush=True)
    return spark.read.parquet(os.path.join(run_dir, "notices", "notices")).drop("batch_id")
