import os
import random
from tidemark.streaming import positions

MESSAGE = "topic string, partition int, offset long"


def test_each_message_counts_once_whenever_it_comes(spark, scratch, monkeypatch):
    monkeypatch.setattr(positions, "STRETCH", 10)
    monkeypatch.setattr(positions, "BATCHES_PER_WHOLE", 3)
    rng = random.Random(8)
    topic = [("a", p, o) for p in range(2) for o in range(120) if o not in (17, 50, 51)] + [("b", 0, o) for o in range(1 << 40, (1 << 40) + 9)]
    late = rng.sample(topic, 25)
    taken, seen, failed = positions.TakenMessages(spark, f"{scratch}/taken"), set(), (4,)
    for batch_id in range(9):
        batch = [m for m in topic if m not in late and m[2] % 120 // 14 == batch_id or rng.random() < 0.1] + (late if batch_id == 7 else [])
        df = spark.createDataFrame([*batch, *batch[:3]], MESSAGE)
        got = [tuple(r) for r in taken.new(df, batch_id, failed).collect()]
        assert sorted(got) == sorted(set(batch) - seen)
        assert sorted(map(tuple, taken.new(df, batch_id, failed).collect())) == sorted(got)
        if batch_id not in failed:
            seen |= set(got)
    ranges = positions.joined_ranges(taken.before(99, failed)).collect()
    assert {(r.topic, r.partition, o) for r in ranges for o in range(r.first, r.last + 1)} == seen


def test_ranges_grow_with_the_gaps_only(spark):
    offsets = spark.range(0, 3_000_000).filter("id % 1000000 <> 5").selectExpr("'a' topic", "0 partition", "id offset")
    assert sorted((r.first, r.last) for r in positions.offset_ranges(offsets).collect()) == [(0, 4), (6, 1_000_004), (1_000_006, 2_000_004), (2_000_006, 2_999_999)]
