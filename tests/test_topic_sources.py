"""Topic readers: the Kafka source is requested, and stored records replay by topic."""

import os
import uuid

import pytest

from usagelens.sources import topic

from .conftest import data_root


def test_subscribe_uses_the_kafka_source(spark):
    # No broker or connector is needed to see which source Spark is asked for.
    try:
        df = topic.subscribe_latest(spark, "localhost:9092", ["behavior", "behavior-replay"])
    except Exception as e:
        assert "kafka" in str(e).lower()
    else:
        assert df.isStreaming
        assert df.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]


@pytest.mark.parametrize("topics,expected", [(["behavior"], {"behavior"}),
                                             (None, {"behavior", "behavior-replay"})])
def test_stored_records_replay_by_topic(spark, topics, expected):
    folder = os.path.join(data_root(), "sf0.001")
    got = {r.topic for r in topic.records_from_table(spark, folder, topics)
           .select("topic").distinct().collect()}
    assert got == expected


def test_start_after_the_end_offsets(spark):
    folder = os.path.join(data_root(), "sf0.001")
    records = topic.records_from_table(spark, folder)
    ends = topic.end_offsets(records)
    assert len(ends) == records.select("topic", "partition").distinct().count()
    assert topic.after_offsets(records, ends).count() == 0
    earlier = [(t, p, e - 1) for t, p, e in ends]
    assert topic.after_offsets(records, earlier).count() == len(ends)


def test_a_restart_delivers_what_arrived_in_between(spark, scratch):
    path = f"{scratch}/offsets-{uuid.uuid4().hex}"
    schema = "topic string, partition int, offset bigint"
    first = spark.createDataFrame([("t", 0, 5), ("t", 1, 9)], schema)
    assert sorted(topic.starting_offsets(first, path)) == [("t", 0, 5), ("t", 1, 9)]
    later = first.union(spark.createDataFrame([("t", 0, 6), ("t", 2, 1)], schema))
    ends = topic.starting_offsets(later, path)
    got = topic.after_offsets(later, ends).collect()
    assert sorted(map(tuple, got)) == [("t", 0, 6), ("t", 2, 1)]
