"""Missing ranges and a backfill on invented topic records."""

import datetime as dt

from quire.plans import topic_backfill
from quire.plans.messages import consume
from quire.streaming.topic import MESSAGE_SCHEMA, stored_messages


def test_ranges_span_offsets_that_the_topic_lacks(spark):
    stored, missing = [2, 10, 11, 25], [1, 3, 4, 8, 12, 24, 30, 31]
    rows = [("t", p, o, o in stored) for p in (0, 1) for o in stored + missing] + [("t", 2, 5, False), ("t", 3, 5, True)]
    records = spark.createDataFrame(rows, "topic string, topic_partition int, partition_offset long, stored boolean")
    want = [("t", p, *r) for p in (0, 1) for r in [(1, 1, 1), (3, 8, 3), (12, 24, 2), (30, 31, 2)]] + [("t", 2, 5, 5, 1)]
    for block in (1, 3, 7, 1000):
        assert sorted(map(tuple, topic_backfill.missing_ranges(records, block).collect())) == want


def test_a_second_backfill_finds_nothing(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    topic = spark.createDataFrame([(i, "t", i % 2, i // 2, at, None, b"{}" if i % 3 else b"not json") for i in range(20)], MESSAGE_SCHEMA)
    received = topic.where("message_id NOT BETWEEN 4 AND 9")
    received.union(topic.where("message_id < 3")).write.parquet(f"{tmp_path}/received")
    consume(spark, stored_messages(spark, f"{tmp_path}/received"), f"{tmp_path}/store")
    ranges = topic_backfill.backfill(spark, topic, f"{tmp_path}/store", f"{tmp_path}/repaired")
    assert sorted(map(tuple, ranges.collect())) == [("t", 0, 2, 4, 3), ("t", 1, 2, 4, 3)]
    assert topic_backfill.backfill(spark, topic, f"{tmp_path}/repaired", f"{tmp_path}/again").count() == 0
