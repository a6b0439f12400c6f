"""Deliver the messages of a topic once each, a bounded number per micro-batch.

A broker caps a micro-batch itself. Spark's file stream only counts files, so a
landed topic is first laid out in files that hold no more than a micro-batch may.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.presets import PROFILE_TOPIC
from tidemark.sources.messages import read_message_stream
from tidemark.streaming.positions import TakenMessages

MESSAGE = ("partition", "offset", "timestamp", "value")


def lay_out(messages: DataFrame, folder: str, max_records: int) -> None:
    """Add messages to a landed topic in files of up to ``max_records`` rows."""
    messages.write.mode("append").option("maxRecordsPerFile", max_records).parquet(folder)


def start_delivery(spark: SparkSession, source: str, out_dir: str, checkpoint: str, topic: str = PROFILE_TOPIC,
                   *, fmt: str = "parquet", max_per_trigger: int = 1):
    """Write each message of ``topic`` once to ``out_dir``, from the earliest offset on, and stop at the end.

    ``max_per_trigger`` caps a micro-batch as in ``read_message_stream``. A
    restart from the checkpoint goes on where the last run ended.
    """
    taken = TakenMessages(spark, f"{out_dir}-positions")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        (taken.new(batch, batch_id).select(*MESSAGE).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}")))

    messages = read_message_stream(spark, source, topic, fmt=fmt, max_per_trigger=max_per_trigger)
    return messages.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
