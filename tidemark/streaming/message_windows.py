"""Streaming counts of total, valid and invalid messages per one-minute event-time window.

Each micro-batch leaves out positions that earlier ones have taken and emits
its counts per window. Window totals are the sum of the emitted counts, so
messages count however late they come, and no window state is kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import stream_rules
from tidemark.sources.messages import read_message_stream
from tidemark.sources.tables import table_path
from tidemark.streaming.positions import TakenMessages


def window_counts(flagged: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per event-time window: window_start, window_end, total, valid, invalid."""
    return flagged.groupBy(F.window("timestamp", width).alias("w")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "valid", "invalid")


def start_window_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                        max_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming count job writing per-batch window counts under ``out_dir``.

    The positions taken are kept beside it, under ``<out_dir>-positions``.
    """
    messages = read_message_stream(spark, source, max_per_trigger=max_per_trigger)
    taken = TakenMessages(spark, f"{out_dir}-positions")

    def emit(batch: DataFrame, batch_id: int) -> None:
        flagged = stream_rules.with_gate_flags(
            stream_rules.decode_profiles(taken.new(batch, batch_id).select("timestamp", "value"), keep=("timestamp",))
        )
        (window_counts(flagged).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_dir))

    writer = messages.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Window totals so far: the sum of every batch's emitted counts."""
    return spark.read.parquet(out_dir).groupBy("window_start", "window_end").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("total", "valid", "invalid")]
    )


def windowed_message_counts(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Run the count stream over the landed topic in ``tables_dir`` and return the window totals."""
    out = os.path.join(run_dir, "counts")
    q = start_window_counts(spark, table_path(tables_dir, "profile_messages"), out, os.path.join(run_dir, "checkpoint"))
    q.awaitTermination()
    return read_window_counts(spark, out)
