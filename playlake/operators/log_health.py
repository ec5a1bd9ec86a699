"""Event log health checks: offset gaps, consumer lag, partition load and per-key ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.ordering import OrderedFrame, highest, last_non_null
from playlake.operators.event_time import with_event_time
from playlake.operators.parsing import parse_events
from playlake.schema import LOG_POSITION_COLUMNS
from playlake.sources.scratch import materialize

# Gap detection first buckets offsets into blocks of 2 ** 12.
_BLOCK_BITS = 12


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive records of each partition."""
    next_offset = F.col("first_offset")
    prev_offset = F.col("offset_before")
    return (
        OrderedFrame.by(
            materialize(find_contiguous_offset_ranges(records)),
            ["log_partition"],
            ["first_offset"],
        )
        .before(
            offset_before=highest(F.col("last_offset")),
            logged_before=last_non_null(F.col("last_at")),
        )
        .rows.filter(next_offset - 1 > prev_offset)
        .select(
            "log_partition",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing_count"),
            "logged_before",
            F.col("first_at").alias("logged_after"),
        )
    )


def find_contiguous_offset_ranges(records: DataFrame) -> DataFrame:
    """Return contiguous offset ranges: one per gap-free block, and one per record in blocks with gaps.

    Gaps are rare, so very few records are shuffled. The list of blocks with gaps is materialized so that
    Spark can use its size to decide whether to broadcast it.
    """
    offset = F.col("log_offset")
    block_key = ["log_partition", "block_no"]
    bucketed = records.select(
        *LOG_POSITION_COLUMNS,
        "logged_at",
        F.shiftright(offset, _BLOCK_BITS).alias("block_no")
    )
    has_gap = F.count("*") <= F.max(offset) - F.min(offset)
    blocks_with_gaps = materialize(
        bucketed.groupBy(*block_key).agg(has_gap.alias("has_hole")).filter("has_hole")
    )
    return (
        bucketed.join(blocks_with_gaps, block_key, "left")
        .groupBy(*block_key, F.when(F.col("has_hole"), offset).alias("lone_offset"))
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.min_by("logged_at", offset).alias("first_at"),
            F.max_by("logged_at", offset).alias("last_at"),
        )
        .drop("block_no", "lone_offset")
    )


def consumer_lag(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute the backlog per consumer and partition, and the number of offsets that expired unread.

    The committed offsets split each partition into a few ranges. The log is aggregated per range in one
    pass, regardless of the number of consumers, and each consumer's lag is the sum of its unread ranges.
    """
    committed_offset = F.col("committed_offset")
    consumer_offsets = checkpoints.groupBy("consumer_name", "log_partition").agg(
        F.max(F.when(F.isnotnull("committed_at"), F.col("next_offset"))).alias(
            "committed_offset"
        )
    )
    consumers = checkpoints.select(F.collect_set("consumer_name")).scalar()

    def when_pending(name: str) -> Column:
        return F.when(
            committed_offset.isNull() | (F.col("first_offset") >= committed_offset),
            F.col(name),
        )

    return (
        _aggregate_offset_ranges(records, consumer_offsets)
        .withColumn("consumers", consumers)
        .withColumn("consumer_name", F.explode("consumers"))
        .join(consumer_offsets, ["consumer_name", "log_partition"], "left")
        .groupBy("consumer_name", "log_partition", committed_offset)
        .agg(
            F.zeroifnull(F.sum(when_pending("records"))).alias("pending_records"),
            F.zeroifnull(F.sum(when_pending("bytes"))).alias("pending_bytes"),
            F.min(when_pending("oldest")).alias("oldest_pending_at"),
            F.greatest(F.min("first_offset") - committed_offset, F.lit(0)).alias(
                "expired_offsets"
            ),
        )
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute hourly record, byte and distinct key counts per partition, along with the most frequent key."""
    has_key = F.isnotnull("msg_key")
    return (
        records.withColumn("hour_start", clock.period_start("logged_at", clock.HOUR))
        .groupBy("log_partition", "hour_start", "msg_key")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("msg_value")).alias("bytes"),
        )
        .groupBy("log_partition", "hour_start")
        .agg(
            F.sum("records").alias("record_count"),
            F.zeroifnull(F.sum("bytes")).alias("value_bytes"),
            F.count("msg_key").alias("key_count"),
            F.min_by(
                "msg_key", F.when(has_key, F.struct(F.negative("records"), "msg_key"))
            ).alias("top_key"),
            F.zeroifnull(F.max(F.when(has_key, F.col("records")))).alias(
                "top_key_records"
            ),
        )
    )


def audit_key_order(records: DataFrame) -> DataFrame:
    """Audit the log's per-player guarantees: a single partition, the correct message key and event-time order."""
    is_wrong_key = ~F.col("msg_key").eqNullSafe(F.col("player_id").cast("binary"))
    events = with_event_time(
        parse_events(records, keep=[*LOG_POSITION_COLUMNS, "msg_key"])
    ).select(
        "player_id",
        *LOG_POSITION_COLUMNS,
        "event_time",
        is_wrong_key.alias("wrong_key")
    )
    ordered = OrderedFrame.by(
        materialize(events), ["player_id", "log_partition"], ["log_offset"]
    )
    return (
        ordered.before(newest_time=highest(F.col("event_time")))
        .rows.groupBy("player_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("log_partition").alias("partition_count"),
            F.count_if("wrong_key").alias("wrong_key_count"),
            F.count_if(F.col("event_time") < F.col("newest_time")).alias(
                "out_of_order_count"
            ),
        )
    )


def _aggregate_offset_ranges(
    records: DataFrame, consumer_offsets: DataFrame
) -> DataFrame:
    """Aggregate the log records between each pair of adjacent committed offsets.

    There is one committed offset per consumer and partition, regardless of log size. They are passed as a
    scalar subquery because joining on the partition would shuffle the entire log into three tasks.
    """
    boundaries_by_partition = (
        consumer_offsets.groupBy("log_partition")
        .agg(F.collect_set("committed_offset").alias("marks"))
        .select(F.map_from_entries(F.collect_list(F.struct("log_partition", "marks"))))
    )
    range_start = F.array_max(
        F.filter("marks", lambda boundary: boundary <= F.col("log_offset"))
    )
    return (
        records.select(
            *LOG_POSITION_COLUMNS,
            "logged_at",
            F.octet_length("msg_value").alias("bytes")
        )
        .withColumn(
            "marks", F.try_element_at(boundaries_by_partition.scalar(), "log_partition")
        )
        .groupBy("log_partition", range_start.alias("last_mark"))
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.count("*").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.min("logged_at").alias("oldest"),
        )
    )
