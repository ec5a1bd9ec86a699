"""The event log: append-only, partitioned, keyed by player and replayable from any offset.

``KafkaLog`` is backed by a Kafka topic and ``FileLog`` by a directory of Parquet files. Both return
records in ``LOG_SCHEMA``, so every job can run on either.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.functions.columns import all_of, any_of
from playlake.functions.ordering import OrderedFrame, with_row_number
from playlake.schema import LOG_SCHEMA
from playlake.session import get_parallelism
from playlake.sources.files import read_files, stream_files
from playlake.sources.scratch import brief_copy
from playlake.sources.table import BatchMarker, Table

DEFAULT_PARTITIONS = 3
DEFAULT_TOPIC = "game-events"

Offsets = Mapping[int, int]
Options = dict[str, str | int]

# For lineage, a file log also stores the ID of each record's source request or archive line.
_TRACED_LOG_SCHEMA = StructType([*LOG_SCHEMA]).add("source_id", "long")

_PUBLICATION = "publication"
_NEXT_OFFSET = "next_offset"
_PARTITIONS = "partitions"

# Sentinel for a partition's earliest offset in Spark's Kafka source.
_KAFKA_EARLIEST = -2

_KAFKA_BATCH_RECORDS_PER_TASK = 2_000_000


class Log(Protocol):
    """The log interface used by jobs. Offsets that are no longer retained are skipped without error."""

    spark: SparkSession

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read the records from ``start`` (inclusive) to ``end`` (exclusive).

        Partitions missing from ``start`` are read from their earliest offset. If ``end`` is omitted, all
        partitions are read to their latest offset; otherwise only the partitions in ``end`` are read.
        """

    def stream(
        self, start: Offsets | None = None, *, in_order: bool = False
    ) -> DataFrame:
        """Stream records beginning at ``start``.

        With ``in_order``, offset order within each partition is preserved across micro-batches.
        """

    def create(self) -> None:
        """Initialize the log so it can be streamed before anything is published."""

    def publish(
        self,
        messages_df: DataFrame,
        order: Sequence[str],
        mark: BatchMarker | None = None,
    ) -> None:
        """Append messages (``msg_key``, ``msg_value``, ``logged_at``, ``source_id``).

        Messages with the same key go to the same partition, sorted ascending by the ``order`` columns,
        which must uniquely identify each message.
        """


@dataclass(frozen=True)
class FileLog:
    """A log backed by a Parquet file or directory. ``options``, such as ``maxFilesPerTrigger``, apply to streams."""

    spark: SparkSession
    path: str
    partitions: int = DEFAULT_PARTITIONS
    options: Options = field(default_factory=dict)

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        return read_files(self.spark, self.path, LOG_SCHEMA).filter(
            _offset_range_filter(start, end)
        )

    def stream(
        self, start: Offsets | None = None, *, in_order: bool = False
    ) -> DataFrame:
        """Stream the log. Files may be out of offset order, so ``in_order`` reads all pending files in one batch."""
        options = {"ignoreMissingFiles": "true", **self.options}
        if in_order:
            options.update(maxFilesPerTrigger=None, maxBytesPerTrigger=None)
        return stream_files(self.spark, self.path, LOG_SCHEMA, **options).filter(
            _offset_range_filter(start, None)
        )

    def read_traced(self) -> DataFrame:
        """Read all records, including the ``source_id`` they were published with."""
        return read_files(self.spark, self.path, _TRACED_LOG_SCHEMA)

    def create(self) -> None:
        self._table()

    def publish(
        self,
        messages_df: DataFrame,
        order: Sequence[str],
        mark: BatchMarker | None = None,
    ) -> None:
        """Append messages, assigning offsets from a single range-partitioned sort across all keys.

        Offsets increase monotonically but are not consecutive. If two publishers write concurrently, one
        fails. Writes with the same ``mark`` are idempotent.
        """
        table = self._table()
        progress = table.resume()
        base_offset = progress.notes.get(_NEXT_OFFSET, 0)
        partitions = progress.notes.get(_PARTITIONS, self.partitions)
        records_df = messages_df.orderBy(*order).select(
            (F.monotonically_increasing_id() + base_offset).alias("log_offset"),
            F.pmod(F.xxhash64("msg_key"), partitions).alias("log_partition"),
            F.lit(DEFAULT_TOPIC).alias("topic"),
            "logged_at",
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            "source_id",
            F.lit(progress.writes).cast("bigint").alias(_PUBLICATION),
        )

        def build_commit_metadata(written_df: DataFrame) -> dict[str, int]:
            return {
                _NEXT_OFFSET: written_df.agg(F.max("log_offset") + 1).first()[0]
                or base_offset,
                _PARTITIONS: partitions,
            }

        table.append(records_df, mark, build_commit_metadata, based_on=progress)

    def _table(self) -> Table:
        """Get or create the backing table, with one partition per publish so streams see each one atomically."""
        schema = StructType([*_TRACED_LOG_SCHEMA]).add(_PUBLICATION, "long")
        return Table(self.spark, self.path).create(
            schema, partition_by=_PUBLICATION, append_only=True
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires ``spark-sql-kafka`` on the classpath; ``options`` are passed to the connector."""

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    options: Options = field(default_factory=dict)
    connector: str = "kafka"
    range_records: int = _KAFKA_BATCH_RECORDS_PER_TASK

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        if end is not None and not end:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        options = self.source_options(start, end)
        return _from_kafka_columns(
            self.spark.read.load(format=self.connector, **options)
        )

    def stream(
        self, start: Offsets | None = None, *, in_order: bool = False
    ) -> DataFrame:
        """Stream the topic. Partitions are always read in offset order, so ``in_order`` has no effect."""
        rate_limit = {
            "maxOffsetsPerTrigger": _KAFKA_BATCH_RECORDS_PER_TASK
            * get_parallelism(self.spark)
        }
        options = rate_limit | self.source_options(start)
        return _from_kafka_columns(
            self.spark.readStream.load(format=self.connector, **options)
        )

    def create(self) -> None:
        """No-op: the broker creates the topic."""

    def publish(
        self,
        messages_df: DataFrame,
        order: Sequence[str],
        mark: BatchMarker | None = None,
    ) -> None:
        """Publish messages in ordered batches of up to ``range_records`` to limit a hot key's load on one task.

        Spark's Kafka sink has at-least-once semantics, so ``mark`` cannot deduplicate a retried batch.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        for batch_df in split_into_ordered_batches(
            messages_df, order, self.range_records
        ):
            to_kafka_columns(batch_df, order).write.save(
                format=self.connector, mode="append", **options
            )

    def source_options(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> Options:
        """Build connector options for an offset range, splitting the topic's few partitions across many tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": get_parallelism(self.spark),
        }
        if end is None:
            options["subscribe"] = self.topic
        else:
            options["assign"] = json.dumps({self.topic: sorted(end)})
            options["endingOffsets"] = json.dumps({self.topic: dict(end)})
        if start:
            partitions = sorted(
                {*range(self.partitions), *start} if end is None else end
            )
            starting_offsets = {
                partition: start.get(partition, _KAFKA_EARLIEST)
                for partition in partitions
            }
            options["startingOffsets"] = json.dumps({self.topic: starting_offsets})
        return options | self.options


def open_log(
    spark: SparkSession,
    location: str,
    options: Options | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> Log:
    """Open the log at a ``kafka://servers/topic`` URI or file path, with the given number of ``partitions``."""
    if location.startswith("kafka://"):
        servers, _, topic = location.removeprefix("kafka://").partition("/")
        return KafkaLog(
            spark, servers, topic or DEFAULT_TOPIC, partitions, options or {}
        )
    return FileLog(spark, location, partitions, options or {})


def split_into_ordered_batches(
    messages_df: DataFrame, order: Sequence[str], batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches of at most ``batch_size`` messages, covering consecutive ranges of the ``order`` columns."""
    with brief_copy(messages_df.withColumn("_all", F.lit(0))) as materialized_df:
        if (count := materialized_df.count()) <= batch_size:
            yield materialized_df
            return
        with brief_copy(
            with_row_number(
                OrderedFrame.by(materialized_df, ["_all"], order, row_count=count),
                "_place",
            )
        ) as numbered_df:
            for start_row in range(1, count + 1, batch_size):
                yield numbered_df.filter(
                    F.col("_place").between(start_row, start_row + batch_size - 1)
                )


def to_kafka_columns(messages_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Repartition messages by key, sort them, and select the columns for Spark's Kafka sink.

    Brokers assign offsets in arrival order, so per-key ordering requires a single task to send each key.
    """
    return (
        messages_df.repartition("msg_key")
        .sortWithinPartitions(*order)
        .selectExpr("msg_key AS `key`", "msg_value AS `value`")
    )


def _from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``LOG_SCHEMA``."""
    return kafka_df.selectExpr(
        "`offset` AS log_offset",
        "CAST(`partition` AS BIGINT) AS log_partition",
        "topic",
        "`timestamp` AS logged_at",
        "`key` AS msg_key",
        "`value` AS msg_value",
    )


def _offset_range_filter(start: Offsets | None, end: Offsets | None) -> Column:
    """Build an offset range filter from simple comparisons to allow Parquet predicate pushdown."""
    partition = F.col("log_partition")
    offset = F.col("log_offset")
    start_filter = all_of(
        (partition != partition_id) | (offset >= bound)
        for partition_id, bound in (start or {}).items()
    )
    if end is None:
        return start_filter
    return start_filter & any_of(
        (partition == partition_id) & (offset < bound)
        for partition_id, bound in end.items()
    )
