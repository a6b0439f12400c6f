"""Audits and profiles of the message topic: positions, lateness, duplicates, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.presets import PROFILE_FIELDS


def dedupe_payloads(messages: DataFrame) -> DataFrame:
    """Keep the lowest offset of each identical non-null payload per topic partition.

    Producer retries resend the same bytes at a later offset. Messages with a
    null value are all kept. Payloads are compared by their SHA-256 digest, so
    the aggregate shuffles 32-byte keys instead of whole payloads, and repeated
    payloads collapse map-side before the shuffle.
    """
    nulls = messages.filter(F.col("value").isNull()).select("topic", "partition", "offset").distinct()
    # Repeated landings of a position carry the same bytes, so they fold into
    # the same digest group without a separate de-duplication pass.
    firsts = (
        messages.filter(F.col("value").isNotNull())
        .groupBy("topic", "partition", F.sha2(F.col("value"), 256).alias("_digest"))
        .agg(F.min("offset").alias("offset"))
    )
    return firsts.select("topic", "partition", "offset").unionByName(nulls)


def partition_offset_audit(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, distinct offsets, gaps, repeats, null values, time range."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"),
        F.min("timestamp").alias("_min_ts"),
        F.max("timestamp").alias("_max_ts"),
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_rows"),
        F.sum("_null").cast("bigint").alias("null_values"),
        F.min("_min_ts").alias("first_ts"),
        F.max("_max_ts").alias("last_ts"),
    )


def late_messages(messages: DataFrame, threshold_s: float = 60.0, bucket_offsets: int = 100_000) -> DataFrame:
    """Messages whose timestamp lags the greatest earlier timestamp of their partition by > threshold.

    A topic has few partitions, each of them large, so a running maximum
    over one window per partition would put a whole partition in one task.
    Instead offsets are cut into buckets: the running maximum runs per
    (partition, bucket) in parallel, and each bucket starts from the maximum
    of all earlier buckets, a prefix over a table of one row per bucket.
    """
    cols = messages.select("partition", "offset", "timestamp", F.floor(F.col("offset") / bucket_offsets).alias("_bucket"))
    per_bucket = cols.groupBy("partition", "_bucket").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("partition", "_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    w = Window.partitionBy("partition", "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.greatest(F.max("timestamp").over(w), F.col("_carry"))
    lateness = (F.unix_micros(prev_max) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return (
        cols.join(carry, ["partition", "_bucket"], "left")
        .select("partition", "offset", "timestamp", lateness.alias("lateness_s"))
        .filter(F.col("lateness_s") > F.lit(threshold_s))
    )


def field_blank_rates(decoded: DataFrame, fields: tuple[str, ...] = PROFILE_FIELDS) -> DataFrame:
    """Per field: messages, nulls, empties and the blank share; one pass, then unpivot."""
    aggs = [F.count(F.lit(1)).alias("messages")]
    for c in fields:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_if(F.col(c) == "").alias(f"{c}__empties")]
    wide = decoded.agg(*aggs)
    stacked = wide.select(
        "messages",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("field"), F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__empties").alias("empties"))
            for c in fields
        ])),
    )
    return stacked.select(
        "field", "messages", "nulls", "empties",
        F.try_divide(F.col("nulls") + F.col("empties"), F.col("messages")).cast("double").alias("blank_rate"),
    )


def hot_usernames(decoded: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` usernames with the most messages, ties by username; rank 1..k.

    Counting combines map-side, and the top-k is a bounded per-task heap
    (TakeOrderedAndProject), so neither step gathers a hot key's rows.
    """
    counts = decoded.filter(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("username").asc()).limit(k)
    # The rank window has no partition key, but it runs over the k rows left after the limit.
    w = Window.orderBy(F.col("messages").desc(), F.col("username").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "username", "messages")


def distinct_usernames_per_day(decoded: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-blank usernames per UTC day, with the exact message count.

    An HLL sketch per day merges across tasks; at low cardinality the sketch
    keeps exact coupons, so small days come out exact.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("timestamp")) / 86400).cast("int"))
    named = F.when(F.col("username") != "", F.col("username"))
    return decoded.groupBy(day.alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(named, lg_k)).alias("usernames"),
        F.count(F.lit(1)).alias("messages"),
    )


def heavy_hitters(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Usernames carrying at least ``share`` of all messages with a username, with their counts.

    Counts combine map-side per task, so a username holding a large share
    still leaves each task as one row. The total is a scalar subquery.
    """
    named = decoded.filter(F.col("username").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("username").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.filter(F.col("estimate") >= F.lit(share) * total)


def near_duplicate_usernames(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Usernames that differ only by letter case or surrounding white space.

    Spellings are distinct non-blank message usernames and stored usernames;
    the normal form is trimmed (Unicode white space) and lower-cased.
    """
    msg_counts = (
        decoded.filter(F.col("username").isNotNull() & (F.col("username") != ""))
        .groupBy("username").agg(F.count(F.lit(1)).alias("_messages"))
    )
    stored_names = stored.select("username").filter(F.col("username").isNotNull()).distinct().withColumn("_stored", F.lit(1))
    spellings = msg_counts.join(stored_names, "username", "full").select(
        "username",
        F.coalesce(F.col("_messages"), F.lit(0)).alias("_messages"),
        F.coalesce(F.col("_stored"), F.lit(0)).alias("_stored"),
    )
    normal = F.lower(F.regexp_replace(F.col("username"), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
    return (
        spellings.groupBy(normal.alias("normal_form"))
        .agg(
            F.sort_array(F.collect_list("username")).alias("spellings"),
            F.sum("_messages").cast("bigint").alias("messages"),
            F.sum("_stored").cast("bigint").alias("stored"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )
