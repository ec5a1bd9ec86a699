"""Streams the event log into the lake.

Each job starts at the earliest offsets, tolerates missing offsets, and checkpoints its progress so that a
restart neither duplicates nor skips records.
"""

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.jobs.compaction import TARGET_FILE_BYTES
from playlake.jobs.maintenance import align_to_lake_schema
from playlake.operators.delays import TOLERANCE_SECONDS, with_timeliness
from playlake.operators.parsing import parse_events, parse_with_errors
from playlake.schema import (
    LAKE_COLUMNS,
    LAKE_SCHEMA,
    LOG_POSITION_COLUMNS,
    POSITIONED_LAKE_SCHEMA,
)
from playlake.sources.lake import get_or_create_lake_table, with_json_names
from playlake.sources.log import Log, Offsets
from playlake.sources.table import Table, get_or_create_table
from playlake.streaming.metrics import observe_event_count
from playlake.streaming.runner import (
    DEFAULT_TRIGGER,
    Trigger,
    append_compacting,
    start_appending,
    start_batches,
    start_fan_out_query,
    start_stateful_query,
)

_QUARANTINE_SCHEMA = (
    "log_partition BIGINT, log_offset BIGINT, reason STRING, msg_value BINARY"
)

# Number of salt buckets used to spread one event's duplicates across tasks.
_DUPLICATE_SALT_BUCKETS = 64


def start_lake_writer(
    log: Log,
    lake_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    *,
    start: Offsets | None = None,
    keep_position: bool = False,
    by_day: bool = False,
    compact_every: int | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    table_format: str = "parquet",
    json_names: bool = False,
) -> StreamingQuery:
    """Start the main ingestion job: parse records, drop non-events, and append the rest to the lake.

    With ``by_day``, a new lake is partitioned by event date. The job compacts its small files every
    ``compact_every`` batches.

    To resume from a writer whose checkpoint was lost, pass its committed offsets as ``start`` on
    every run. A ``table_format`` other than Parquet, such as ``delta``, is written by its own Spark sink;
    set ``json_names`` if that table already exists and uses the JSON field names as column names.
    """
    events = observe_event_count(
        parse_events(
            log.stream(start), keep=LOG_POSITION_COLUMNS if keep_position else ()
        )
    )
    if table_format != "parquet":
        writer = (
            with_json_names(events) if json_names else events
        ).writeStream.trigger(**trigger)
        return writer.start(lake_path, table_format, checkpointLocation=checkpoint)
    lake = get_or_create_lake_table(
        log.spark,
        lake_path,
        by_day,
        POSITIONED_LAKE_SCHEMA if keep_position else LAKE_SCHEMA,
    )
    write_batch = partial(
        append_compacting,
        lake,
        compact_every=compact_every,
        target_file_bytes=target_file_bytes,
    )
    return start_batches(
        align_to_lake_schema(lake, events), write_batch, checkpoint, trigger
    )


def start_raw_copy(
    log: Log, table_path: str, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Copy raw records to a table as an independent consumer, preserving them beyond the log's retention."""
    records = log.stream()
    return start_appending(
        records, get_or_create_table(records, table_path), checkpoint, trigger
    )


def start_with_dead_letters(
    log: Log,
    lake_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append events to the lake, and quarantine rejected or partly parsed records with their raw bytes and a reason."""
    has_error = F.isnotnull("reason")
    records = parse_with_errors(
        log.stream().select(*LOG_POSITION_COLUMNS, "msg_value")
    ).withColumn("msg_value", F.when(has_error, F.col("msg_value")))
    spark = records.sparkSession
    outputs = {
        get_or_create_lake_table(spark, lake_path): F.col("is_event"),
        Table(spark, quarantine_path).create(_QUARANTINE_SCHEMA): has_error,
    }
    return start_fan_out_query(records, outputs, checkpoint, trigger)


def start_with_late_events(
    log: Log,
    lake_path: str,
    side_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    *,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Append on-time events to the lake, and route late, future-dated and untimestamped events to a side table.

    Lateness is measured against the record's own log time, not a watermark, so it does not depend on
    processing time or batch boundaries.
    """
    events = with_timeliness(
        parse_events(log.stream(), keep=[*LOG_POSITION_COLUMNS, "logged_at"]),
        tolerance_seconds,
    )
    outputs = {
        get_or_create_lake_table(events.sparkSession, lake_path): F.isnull("reason"),
        get_or_create_table(events, side_path): F.isnotnull("reason"),
    }
    return start_fan_out_query(events, outputs, checkpoint, trigger)


def start_without_copies(
    log: Log,
    lake_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    *,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Append deduplicated events to the lake, however far apart the duplicates arrive.

    This requires on-disk state for every event ever seen. If duplicates are known to arrive within
    an interval such as ``"3 days"``, pass it as ``forget_after`` to bound the state.
    """
    events = parse_events(log.stream(), keep=LOG_POSITION_COLUMNS)
    lake = get_or_create_lake_table(events.sparkSession, lake_path)
    columns = list(LAKE_COLUMNS)
    if forget_after:
        # Watermark on processing time so that no record is dropped as late.
        watermarked = events.withColumn("read_at", F.current_timestamp()).withWatermark(
            "read_at", forget_after
        )
        deduplicated = watermarked.dropDuplicatesWithinWatermark(columns)
    else:
        # Deduplicate on a salted key first so a heavily duplicated event does not skew the final deduplication.
        salted = events.withColumn(
            "salt", F.pmod(F.xxhash64(*LOG_POSITION_COLUMNS), _DUPLICATE_SALT_BUCKETS)
        )
        deduplicated = salted.dropDuplicates([*columns, "salt"]).dropDuplicates(columns)
    return start_stateful_query(
        align_to_lake_schema(lake, deduplicated.select(*columns)),
        lake,
        checkpoint,
        trigger,
        "append",
    )
