"""Keyed profile table: latest row per key, upserts, changes and versions.

The keyed store replaces a whole row when a later valid message for the same
username arrives. "Later" is the message order (timestamp, partition, offset),
so the result does not depend on how messages were cut into micro-batches.

A few usernames can carry a large share of all messages, so the latest row is
picked with an aggregate (``max`` of an ordered struct), which combines
map-side: each task sends at most one row per username to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import shared_dir
from tidemark.presets import NON_KEY_COLUMNS, TABLE_COLUMNS

ORDER = ("timestamp", "partition", "offset")


def latest_per_key(valid: DataFrame, key: str = "username", order: tuple[str, ...] = ORDER,
                   columns: tuple[str, ...] = TABLE_COLUMNS) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``, with its columns and order fields."""
    payload = [c for c in columns if c != key]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    return (
        valid.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"_best.{c}").alias(c) for c in payload], *[F.col(f"_best.{c}").alias(c) for c in order])
    )


def upsert_latest(stored: DataFrame, valid: DataFrame, key: str = "username",
                  order: tuple[str, ...] = ORDER, columns: tuple[str, ...] = TABLE_COLUMNS,
                  keep_order: bool = False) -> DataFrame:
    """Apply valid messages to a keyed table: the latest message per key replaces the row whole.

    Stored rows rank below every message unless they carry the order
    columns themselves (a compacted snapshot), in which case they compete in
    message order. Stored rows and messages meet in a single aggregate, so
    the whole upsert costs one shuffle on the key, with messages
    pre-combined per task. ``keep_order`` keeps the winning order fields.
    """
    payload = [c for c in columns if c != key]
    types = {c: valid.schema[c].dataType for c in order}
    msg_rank = F.struct(F.lit(1).alias("src"), *[F.col(c) for c in order])
    if all(c in stored.columns for c in order):
        old_rank = F.struct(
            F.when(F.col(order[0]).isNull(), F.lit(0)).otherwise(F.lit(1)).alias("src"),
            *[F.col(c).cast(types[c]).alias(c) for c in order],
        )
    else:
        old_rank = F.struct(F.lit(0).alias("src"), *[F.lit(None).cast(types[c]).alias(c) for c in order])
    both = valid.filter(F.col(key).isNotNull()).select(
        key, F.struct(msg_rank.alias("rank"), *[F.col(c) for c in payload]).alias("_row")
    ).unionByName(
        stored.select(key, F.struct(old_rank.alias("rank"), *[F.col(c) for c in payload]).alias("_row"))
    )
    merged = both.groupBy(key).agg(F.max("_row").alias("_row"))
    extra = [F.col(f"_row.rank.{c}").alias(c) for c in order] if keep_order else []
    return merged.select(key, *[F.col(f"_row.{c}").alias(c) for c in payload], *extra)


def store_changes(stored: DataFrame, latest: DataFrame, key: str = "username",
                  compared: tuple[str, ...] = NON_KEY_COLUMNS) -> DataFrame:
    """For each key in ``latest``, whether the upsert inserts, updates or leaves it unchanged.

    ``changed_columns`` lists differing columns in table order (null-safe,
    byte-exact); it is empty for inserts and unchanged rows.
    """
    s = stored.select(key, *[F.col(c).alias(f"_old_{c}") for c in compared], F.lit(True).alias("_exists"))
    joined = latest.select(key, *compared).join(s, key, "left")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in compared
    ]))
    change = (
        F.when(F.col("_exists").isNull(), F.lit("insert"))
        .when(F.size(diffs) > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        key,
        change.alias("change"),
        F.when(F.col("_exists").isNull(), F.array().cast("array<string>")).otherwise(diffs).alias("changed_columns"),
    )


def profile_versions(valid: DataFrame, key: str = "username", order: tuple[str, ...] = ORDER,
                     compared: tuple[str, ...] = NON_KEY_COLUMNS, bucket_seconds: int = 300,
                     materialize: bool = True) -> DataFrame:
    """Versions of each key's content with validity intervals.

    A version starts at a message whose compared columns differ (null-safe)
    from the previous valid message of the key; repeats extend it.
    ``valid_to`` is the next version's start, null for the current one.

    One key can carry a large share of all messages, so its history is not
    ordered in one window. Messages are cut into (key, time bucket) windows
    that run in parallel; the first message of a bucket compares with the
    last message of the key's previous non-empty bucket, found by a window
    over a table of one row per (key, bucket). The next version start is
    linked the same way.
    """
    bucket = F.floor(F.unix_seconds(F.col("timestamp")) / bucket_seconds)
    content = F.struct(*[F.col(c) for c in compared])
    rows = (valid.filter(F.col(key).isNotNull()).select(key, *order, *compared, bucket.alias("_bucket"))
            .repartition(key, "_bucket"))
    if materialize:
        # Several steps read these rows; a reliable checkpoint in the shared
        # folder computes them (and any parsing behind them) once.
        shared_dir(valid.sparkSession)
        rows = rows.checkpoint(eager=True)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c) for c in order])
    by_bucket = Window.partitionBy(key).orderBy("_bucket")

    last = rows.groupBy(key, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in order], content.alias("_c"))).alias("_last"))
    carry_in = last.select(key, "_bucket", F.lag(F.col("_last._c")).over(by_bucket).alias("_carry"))
    starts = (
        rows.join(carry_in, [key, "_bucket"], "left")
        .withColumn("_prev", F.coalesce(F.lag(content).over(in_bucket), F.col("_carry")))
        .filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(content))
        .drop("_prev", "_carry")
    )
    first = starts.groupBy(key, "_bucket").agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    carry_out = first.select(key, "_bucket", F.lead(F.col("_first.timestamp")).over(by_bucket).alias("_next_bucket"))
    nxt = F.coalesce(F.lead("timestamp").over(in_bucket), F.col("_next_bucket"))
    return starts.join(carry_out, [key, "_bucket"], "left").select(
        key,
        F.col("timestamp").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *compared,
    )
