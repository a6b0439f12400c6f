import os

from pyspark.sql import functions as F

from tidemark.operators.keyed import ORDER
from tidemark.plans import profiles, store
from tidemark.presets import TABLE_COLUMNS
from tidemark.sources.store import ProfileStore
from tidemark.sources.tables import read_table
from tidemark.streaming.delivery import lay_out
from tidemark.streaming.profile_store import BatchGate, start_profile_store


def rows(df):
    return sorted(df.collect(), key=repr)


def test_registered_table_shows_every_batch_before_and_after_a_fold(spark, sf001, scratch):
    table = ProfileStore(spark, os.path.join(scratch, "table"), namespace="live", table="users")
    table.bootstrap(read_table(spark, sf001, "stored_profiles"))
    sizes, topic = [], os.path.join(scratch, "topic")

    def look(batch_id):
        named = spark.table("live.users")
        assert named.columns == list(TABLE_COLUMNS)
        before = rows(named)
        if batch_id % 2:
            table.compact()
            table.compact()
        assert rows(spark.table("live.users")) == rows(table.current()) == before
        sizes.append(len(before))

    lay_out(read_table(spark, sf001, "profile_messages"), topic, 200)
    start_profile_store(spark, topic, table, os.path.join(scratch, "c"), max_per_trigger=1, gate=BatchGate(table, after_table_write=look)).awaitTermination()
    assert len(sizes) > 2 and sizes == sorted(sizes) and sizes[-1] > sizes[0]
    assert rows(spark.table("live.users")) == rows(profiles.stored_with_messages(spark, sf001))


def newest(spark, tables):
    """Position of the newest valid message per username."""
    best = {}
    for r in profiles.valid_messages(spark, tables).collect():
        best[r.username] = max(best.get(r.username, (r.timestamp, r.partition, r.offset)), (r.timestamp, r.partition, r.offset))
    return best


def test_last_snapshot_has_the_table_and_the_positions(spark, sf001):
    found = store.store_compaction(spark, sf001)
    assert found.columns == [*TABLE_COLUMNS, *ORDER]
    assert rows(found.select(*TABLE_COLUMNS)) == rows(profiles.stored_with_messages(spark, sf001))
    best = newest(spark, sf001)
    assert {r.username: tuple(r[c] for c in ORDER) for r in found.collect() if r.timestamp} == best


def test_daily_report_equals_the_table_at_the_end_of_each_day(spark, sf001):
    messages = profiles.valid_messages(spark, sf001).withColumn("day", F.to_date("timestamp")).collect()
    table = {r.username: tuple(r[c] for c in TABLE_COLUMNS) for r in read_table(spark, sf001, "stored_profiles").collect()}
    days = [r.day for r in read_table(spark, sf001, "profile_messages").filter("topic = 'user_profile_stream'").select(F.to_date("timestamp").alias("day")).distinct().orderBy("day").collect()]
    want = []
    for day in days:
        before = dict(table)
        for r in sorted((m for m in messages if m.day == day), key=lambda m: (m.timestamp, m.partition, m.offset)):
            table[r.username] = tuple(r[c] for c in TABLE_COLUMNS)
        want.append((day, len(table), len(table.keys() - before.keys()), sum(table[u] != row for u, row in before.items())))
    assert sorted(map(tuple, store.live_profile_table(spark, sf001).collect())) == want
