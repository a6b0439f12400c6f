"""The profile topic as a batch or streaming DataFrame.

A landed topic is a table of message-stream records (key, value, topic,
partition, offset, timestamp, timestampType). With a message broker connector
on the classpath the same functions read the live topic; the DataFrame shape
is identical either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.presets import PROFILE_TOPIC
from tidemark.schemas import PROFILE_MESSAGES
from tidemark.sources.tables import stream_table

POSITION = ("topic", "partition", "offset")


def topic_messages(messages: DataFrame, topic: str | None = PROFILE_TOPIC) -> DataFrame:
    """Messages of one topic (all topics when ``topic`` is None), one row per position.

    A landed segment can repeat, giving identical rows at the same
    (topic, partition, offset); each position is kept once. The de-duplication
    is an aggregate on the position, so repeated copies collapse map-side
    before the shuffle.
    """
    if topic is not None:
        messages = messages.filter(F.col("topic") == F.lit(topic))
    return messages.dropDuplicates(list(POSITION))


def read_message_stream(
    spark: SparkSession,
    source: str,
    topic: str = PROFILE_TOPIC,
    *,
    fmt: str = "parquet",
    max_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset as a streaming DataFrame.

    ``fmt="kafka"`` reads a live broker (``source`` is the bootstrap servers);
    ``"parquet"`` reads a landed topic, a folder or a single file. ``max_per_trigger``
    caps one micro-batch: messages of a broker, files of a landed topic.
    """
    reader = spark.readStream
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.bootstrap.servers", source)
        opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", "earliest")
        if max_per_trigger:
            opts.setdefault("maxOffsetsPerTrigger", str(max_per_trigger))
        stream = reader.format("kafka").options(**opts).load()
    else:
        stream = stream_table(spark, source, PROFILE_MESSAGES, max_per_trigger).select(*PROFILE_MESSAGES.fieldNames())
        stream = stream.filter(F.col("topic") == F.lit(topic))
    return stream


def write_messages(messages: DataFrame, target: str, topic: str = PROFILE_TOPIC, *, fmt: str = "parquet",
                   options: dict[str, str] | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Publish keyed messages (``key``, ``value`` binary columns).

    ``fmt="kafka"`` writes to a live broker (``target`` is the bootstrap
    servers). Any file format adds to a landed-topic folder; with
    ``partition_by`` (for example the run) it replaces the partitions written.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.bootstrap.servers", target)
        opts.setdefault("topic", topic)
        messages.select("key", "value").write.format("kafka").options(**opts).save()
        return
    writer = messages.write.mode("append").options(**opts)
    if partition_by:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.format(fmt).save(target)
