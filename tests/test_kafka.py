"""Tests for the library's use of Spark's Kafka connector, run without a broker.

A fake data source serves three synthetic records with the connector's columns.
"""

import json
from functools import partial

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    SimpleDataSourceStreamReader,
)

from playlake.functions.frames import create_small_dataframe
from playlake.schema import LOG_SCHEMA
from playlake.sources.lake import read_lake
from playlake.sources.log import (
    KafkaLog,
    split_into_ordered_batches,
    open_log,
    to_kafka_columns,
)
from playlake.streaming.ingest import start_lake_writer
from playlake.streaming.runner import run_available_now
from tests.support.build import at, lake_row, log_record, payload
from tests.support.compare import to_multiset

VALUES = [payload("ann"), "not json", payload("bob")]


@pytest.fixture(scope="module")
def topic(spark):
    records = [
        (b"ann", text.encode(), "game-events", 0, offset, at(0))
        for offset, text in enumerate(VALUES)
    ]

    class FakeBatchReader(DataSourceReader):
        def read(self, partition):
            return iter(records)

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(records[start["next"] :]), {"next": len(records)}

    class FakeKafkaSource(DataSource):
        def schema(self):
            return "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def reader(self, schema):
            return FakeBatchReader()

        def simpleStreamReader(self, schema):
            return FakeStreamReader()

    spark.dataSource.register(FakeKafkaSource)
    return KafkaLog(spark, "broker:9092", connector=FakeKafkaSource.name())


def test_reads_topic_as_log_records(topic):
    assert topic.read().schema == topic.read(end={}).schema == LOG_SCHEMA
    assert to_multiset(topic.read()) == to_multiset(
        log_record(offset, text) for offset, text in enumerate(VALUES)
    )
    assert topic.read(end={}).isEmpty()


def test_lake_writer_consumes_topic(spark, topic, site):
    run_available_now(
        partial(start_lake_writer, topic, site / "lake", site / "checkpoint")
    )
    assert to_multiset(read_lake(spark, site / "lake")) == to_multiset(
        [lake_row("ann"), lake_row("bob")]
    )


def test_messages_are_ordered_per_key(spark):
    schema = "msg_key STRING, msg_value STRING, n INT"
    messages_df = create_small_dataframe(
        spark, [("ann", "late", 2), ("ann", "early", 1)], schema
    )
    assert to_kafka_columns(messages_df, ["n"]).collect() == [
        ("ann", "early"),
        ("ann", "late"),
    ]


def test_publish_batches_are_bounded_and_preserve_hot_key_order(spark, small_slices):
    messages_df = spark.range(100).selectExpr(
        "'shared' AS msg_key", "99 - id AS msg_value", "99 - id AS n"
    )
    batches = [
        to_kafka_columns(batch_df, ["n"]).collect()
        for batch_df in split_into_ordered_batches(messages_df, ["n"], 40)
    ]
    assert list(map(len, batches)) == [40, 40, 20]
    assert [row.value for batch in batches for row in batch] == list(range(100))


def test_starting_offsets_cover_all_configured_partitions(spark):
    options = open_log(spark, "kafka://broker:9092/plays", partitions=9).source_options(
        {0: 5, 7: 9}
    )
    assert list(json.loads(options["startingOffsets"])["plays"].values()) == [
        5,
        -2,
        -2,
        -2,
        -2,
        -2,
        -2,
        9,
        -2,
    ]


def test_source_options_start_at_earliest_and_tolerate_data_loss(spark):
    log = open_log(
        spark, "kafka://one:9092,two:9092/plays", {"maxOffsetsPerTrigger": 5}
    )
    assert log.source_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "plays",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": 8,
        "maxOffsetsPerTrigger": 5,
    }


def test_offset_ranges_cover_every_consumed_partition(spark):
    log = KafkaLog(spark, "broker:9092", "plays")
    assert json.loads(log.source_options({1: 7})["startingOffsets"]) == {
        "plays": {"0": -2, "1": 7, "2": -2}
    }
    bounded_options = log.source_options({0: 3, 1: 7}, {1: 9})
    ranges = [
        json.loads(bounded_options[name])["plays"]
        for name in ("assign", "startingOffsets", "endingOffsets")
    ]
    assert ranges == [[1], {"1": 7}, {"1": 9}]
