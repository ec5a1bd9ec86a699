"""Committed offsets of the log's consumers, read from their checkpoint records.

Batches that were planned but never committed are ignored. The results are only a few numbers per log
partition and are returned as Python values so that they can be pushed down as filters on the log files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The consumer that writes to the lake table.
LAKE_WRITER = "lake_writer"


class OffsetRange(NamedTuple):
    """Start (inclusive) and end (exclusive) offsets, keyed by partition."""

    start: dict[int, int]
    end: dict[int, int]


def get_committed_range(
    checkpoints: DataFrame, consumer: str = LAKE_WRITER
) -> OffsetRange:
    """Return the consumer's first and last committed offsets for each partition with a commit."""
    ranges = (
        checkpoints.filter(
            (F.col("consumer_name") == consumer) & F.isnotnull("committed_at")
        )
        .groupBy("log_partition")
        .agg(F.min("next_offset"), F.max("next_offset"))
        .collect()
    )
    return OffsetRange(
        start={partition: first for partition, first, _ in ranges},
        end={partition: last for partition, _, last in ranges},
    )


def get_committed_offsets(
    checkpoints: DataFrame, consumer: str = LAKE_WRITER
) -> dict[int, int]:
    """Return the offset the consumer resumes from for each partition with a commit."""
    return get_committed_range(checkpoints, consumer).end
