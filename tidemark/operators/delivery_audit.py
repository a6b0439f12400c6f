"""Check that published records arrived: on the topic, and in the keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.series import utc_hour
from tidemark.presets import PROFILE_FIELDS


def content() -> Column:
    """Digest of the 11 profile columns, in which null and empty text differ."""
    return F.sha2(F.to_json(F.struct(*PROFILE_FIELDS), {"ignoreNullFields": "false"}), 256)


def with_arrival(records: DataFrame, messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Records with ``delivered_at``, ``is_stored`` and ``is_replaced``.

    A record arrived with the first message of the same content at or after its
    ``requested_at``. It is looked for within the hour first and then among the
    first messages of later hours, so content that is sent very often spreads
    over many tasks.
    """
    records = records.withColumn("content", content()).withColumn("hour", utc_hour(F.col("requested_at")))
    asked = records.select("content", F.col("requested_at").alias("at"), F.lit(None).cast("timestamp").alias("sent")).distinct()
    sent = messages.select(content().alias("content"), F.col("timestamp").alias("at"), F.col("timestamp").alias("sent")).distinct()
    events = asked.unionByName(sent.join(asked.select("content"), "content", "left_semi")).withColumn("hour", utc_hour(F.col("at")))
    # messages at the same moment as the request count, as the range takes in its peers
    in_hour = Window.partitionBy("content", "hour").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.partitionBy("content").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    soon = events.withColumn("soon", F.min("sent").over(in_hour)).filter("sent is null").select("content", F.col("at").alias("requested_at"), "soon")
    hours = events.groupBy("content", "hour").agg(F.min("sent").alias("first")).select("content", "hour", F.min("first").over(later).alias("late"))
    table = stored.select("username", content().alias("held"))
    return (
        records.join(soon, ["content", "requested_at"], "left").join(hours, ["content", "hour"], "left").join(table, "username", "left")
        .withColumn("delivered_at", F.coalesce("soon", "late"))
        .withColumn("is_stored", F.coalesce(F.col("held") == F.col("content"), F.lit(False)))
        .withColumn("is_replaced", F.coalesce(F.col("held") != F.col("content"), F.lit(False)))
        .drop("content", "hour", "soon", "late", "held")
    )


def delivery_report(checked: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: records published, delivered, stored and replaced, and the longest delay in seconds."""
    delay = (F.unix_micros("delivered_at") - F.unix_micros("requested_at")) / 1e6
    counts = checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("published"), F.count("delivered_at").alias("delivered"), F.count_if("is_stored").alias("stored"),
        F.count_if("is_replaced").alias("replaced"), F.max(delay).alias("max_delay_s"))
    names = ("published", "delivered", "stored", "replaced")
    return runs.join(counts, "run_id", "left").select("run_id", *(F.coalesce(n, F.lit(0)).alias(n) for n in names), "max_delay_s")
