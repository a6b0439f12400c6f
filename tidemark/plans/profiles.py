"""Jobs over the profile topic: decoding, the stream quality gate, the keyed store
as a batch computation, and topic audits.

Every job reads the landed topic ``profile_messages`` (and ``stored_profiles``
where it needs the table) from ``tables_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import full_match
from tidemark.operators import keyed, stream_rules, topic_audit
from tidemark.operators.linking import connected_components
from tidemark.presets import PROFILE_FIELDS, TABLE_COLUMNS
from tidemark.sources.messages import topic_messages
from tidemark.sources.tables import read_table

_POS = ("partition", "offset")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_messages")


def decoded_messages(spark: SparkSession, tables_dir: str, *, dedupe: bool = True,
                     keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Profile-topic messages decoded to 11 text columns plus ``corrupt``.

    ``dedupe=False`` skips the position de-duplication for consumers that are
    idempotent under repeated rows (latest-per-key, versions), saving a shuffle.
    """
    msgs = _messages(spark, tables_dir)
    msgs = topic_messages(msgs) if dedupe else msgs.filter(F.col("topic") == "user_profile_stream")
    return stream_rules.decode_profiles(msgs.select(*keep, "value"), keep=keep)


def flagged_messages(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Decoded messages with one flag per stream rule and ``is_valid``."""
    return stream_rules.with_gate_flags(decoded_messages(spark, tables_dir, **kw))


def valid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decoded messages, not de-duplicated (their consumers are idempotent)."""
    return flagged_messages(spark, tables_dir, dedupe=False).filter(F.col("is_valid"))


# ------------------------------------------------------------------ reading


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload decoded to the 11 text columns, with ``corrupt``."""
    return decoded_messages(spark, tables_dir, keep=_POS)


# ------------------------------------------------------------------ stream rules


def _once(decoded: DataFrame, *columns: str | Column) -> DataFrame:
    """A few columns of decoded messages, one row per position.

    Repeated landings are identical, so they can go after decoding; then the
    shuffle moves these columns and not the payloads.
    """
    return decoded.select(*_POS, *columns).dropDuplicates(list(_POS))


def _flag(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _once(flagged_messages(spark, tables_dir, dedupe=False, keep=_POS), name)


def _usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _once(decoded_messages(spark, tables_dir, dedupe=False), "timestamp", "username")


def gate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``required_ok``: false iff a required field is blank."""
    return _flag(spark, tables_dir, "required_ok")


def gate_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``email_ok``: false iff a non-blank email does not have the allowed shape."""
    return _flag(spark, tables_dir, "email_ok")


def gate_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``date_ok``: false iff a non-blank registration date lacks the timestamp shape."""
    return _flag(spark, tables_dir, "date_ok")


def gate_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gender_ok``: false iff a non-blank gender is not an allowed value."""
    return _flag(spark, tables_dir, "gender_ok")


def gate_username_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``length_ok``: false iff a non-blank username is outside 3..30 code points."""
    return _flag(spark, tables_dir, "length_ok")


def gate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All decoded messages with ``is_valid``; filtering on it gives the two sides."""
    return flagged_messages(spark, tables_dir, keep=_POS).select(*_POS, *PROFILE_FIELDS, "is_valid")


def gate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's counters over all messages: totals, valid, invalid, per-rule failures."""
    return stream_rules.gate_metrics(flagged_messages(spark, tables_dir, keep=_POS))


def stream_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with position, raw payload text and the rules they fail."""
    msgs = topic_messages(_messages(spark, tables_dir)).select(
        "partition", "offset", "timestamp", "value",
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )
    flagged = stream_rules.with_gate_flags(
        stream_rules.decode_profiles(msgs, keep=("partition", "offset", "timestamp", "payload"))
    )
    return flagged.filter(~F.col("is_valid")).select(
        "partition", "offset", "timestamp", "payload", stream_rules.failed_rules(flagged).alias("failed_rules")
    )


# ------------------------------------------------------------------ keyed store (batch forms)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid profile per username from the messages alone, with its position."""
    latest = keyed.latest_per_key(valid_messages(spark, tables_dir))
    return latest.select(*PROFILE_FIELDS, "partition", "offset", "timestamp")


def stored_with_messages(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The keyed table after applying valid messages (up to ``as_of``) to ``stored_profiles``."""
    valid = valid_messages(spark, tables_dir)
    if as_of is not None:
        valid = valid.filter(F.col("timestamp") <= F.lit(as_of))
    stored = read_table(spark, tables_dir, "stored_profiles")
    return keyed.upsert_latest(stored, valid).select(*TABLE_COLUMNS)


def profile_store_as_of(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Point-in-time table: stored rows updated by valid messages with timestamp <= ``as_of``."""
    return stored_with_messages(spark, tables_dir, as_of)


def store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update or unchanged per username the messages touch, with changed columns."""
    latest = keyed.latest_per_key(valid_messages(spark, tables_dir))
    return keyed.store_changes(read_table(spark, tables_dir, "stored_profiles"), latest)


def profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each username's valid content versions with validity intervals."""
    return keyed.profile_versions(valid_messages(spark, tables_dir))


# ------------------------------------------------------------------ topic audits and profiles


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions kept after dropping repeated landings and retried identical payloads."""
    return topic_audit.dedupe_payloads(_messages(spark, tables_dir))


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset coverage per topic partition."""
    return topic_audit.partition_offset_audit(_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages more than a minute behind an earlier offset of their partition."""
    return topic_audit.late_messages(topic_messages(_messages(spark, tables_dir)))


def field_blank_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile field: how often it is null or empty."""
    decoded = decoded_messages(spark, tables_dir, dedupe=False, keep=_POS)
    return topic_audit.field_blank_rates(_once(decoded, *(F.left(F.col(c), F.lit(1)).alias(c) for c in PROFILE_FIELDS)))


def hot_usernames_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 usernames with the most messages."""
    return topic_audit.hot_usernames(_usernames(spark, tables_dir))


def distinct_usernames_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct usernames and exact messages per UTC day."""
    return topic_audit.distinct_usernames_per_day(_usernames(spark, tables_dir))


def username_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames carrying at least 1% of messages, with counts."""
    return topic_audit.heavy_hitters(_usernames(spark, tables_dir))


def username_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames equal up to case and surrounding white space."""
    return topic_audit.near_duplicate_usernames(
        _usernames(spark, tables_dir), read_table(spark, tables_dir, "stored_profiles")
    )


def reject_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: messages, rejects, reject share and failures per stream rule."""
    flags = ("is_valid", "required_ok", "email_ok", "date_ok", "gender_ok", "length_ok")
    flagged = _once(flagged_messages(spark, tables_dir, dedupe=False), "timestamp", *flags)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("timestamp")) / 86400).cast("int"))
    return flagged.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        (F.count_if(~F.col("is_valid")) / F.count(F.lit(1))).alias("reject_rate"),
        F.count_if(~F.col("required_ok")).alias("required_fields"),
        F.count_if(~F.col("email_ok")).alias("email_format"),
        F.count_if(~F.col("date_ok")).alias("date_format"),
        F.count_if(~F.col("gender_ok")).alias("gender_values"),
        F.count_if(~F.col("length_ok")).alias("username_length"),
    )


def windowed_message_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and invalid messages per one-minute event-time window (batch form)."""
    flagged = flagged_messages(spark, tables_dir)
    win = F.window("timestamp", "1 minute")
    return flagged.groupBy(win.alias("w")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "valid", "invalid")


# ------------------------------------------------------------------ reports on users


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames whose profiles share an email or phone, directly or through others, with their group.

    Every shared value links its users to the smallest of them, so a value that
    many share gives one link for each.
    """
    seen = valid_messages(spark, tables_dir).select("username", "email", "phone").unionByName(
        read_table(spark, tables_dir, "stored_profiles").select("username", "email", "phone"))
    contacts = seen.select("username", F.inline(F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("contact")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("contact")),
    ))).filter(F.col("contact") != "").distinct()
    first = contacts.groupBy("kind", "contact").agg(F.min("username").alias("first"))
    groups = connected_components(contacts.join(first, ["kind", "contact"]), "username", "first")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("username"), F.col("component").alias("group_id"), "group_size")


def stale_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose newest update was rejected, with how many updates the profile table misses."""
    flagged = flagged_messages(spark, tables_dir, dedupe=False)
    place = F.struct("timestamp", "partition", "offset")
    updates = _once(flagged, "timestamp", "username", "is_valid", F.array_sort(stream_rules.failed_rules(flagged)).alias("failed_rules"))
    updates = updates.filter(F.col("username") != "").withColumn("place", place)
    users = updates.groupBy("username").agg(
        F.max(F.struct("place", "is_valid", "failed_rules")).alias("last"),
        F.max(F.when(F.col("is_valid"), F.col("place"))).alias("valid"),
    ).filter(~F.col("last.is_valid"))
    missed = (
        updates.filter(~F.col("is_valid")).join(users.select("username", "valid"), "username")
        .filter(F.col("valid").isNull() | (F.col("place") > F.col("valid")))
        .groupBy("username").agg(F.count(F.lit(1)).alias("rejected_updates"))
    )
    stored = read_table(spark, tables_dir, "stored_profiles").select("username", F.lit(True).alias("stored"))
    return users.join(missed, "username").join(stored, "username", "left").select(
        "username", F.col("last.place.timestamp").alias("rejected_at"), F.col("last.failed_rules").alias("failed_rules"),
        "rejected_updates", F.col("valid.timestamp").alias("valid_at"),
        (F.col("valid").isNotNull() | F.coalesce("stored", F.lit(False))).alias("in_store"),
    )


def user_growth_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and total users of the profile table per country and month of registration."""
    month = F.left("registered_date", F.lit(7))
    users = stored_with_messages(spark, tables_dir).select(
        F.substring_index("address", ", ", -1).alias("country"),
        F.when(full_match(month, "[0-9]{4}-(0[1-9]|1[0-2])"), month).alias("month"),
    )
    new = users.groupBy("country", "month").agg(F.count(F.lit(1)).alias("new_users"))
    # one row per country and month, so a country's window is short
    so_far = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("month").isNotNull(), F.col("new_users"))
    return new.withColumn("total_users", F.when(F.col("month").isNotNull(), F.sum(known).over(so_far)))
