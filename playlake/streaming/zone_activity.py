"""Streaming event counts and exact distinct player counts per zone, over sliding windows of log time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions import clock
from playlake.operators.parsing import parse_events
from playlake.sources.log import Log
from playlake.sources.scratch import cached
from playlake.sources.table import BatchMarker, Table
from playlake.sources.upserts import upsert
from playlake.streaming.lookback import read_rows_in_window
from playlake.streaming.runner import (
    DEFAULT_TRIGGER,
    Trigger,
    append_compacting,
    start_batches,
)

WINDOW_SECONDS = 10 * clock.MINUTE
SLIDE_SECONDS = 5 * clock.MINUTE

_ACTIVITY_SCHEMA = """
    window_start TIMESTAMP, zone_name STRING, event_count BIGINT, player_count BIGINT, window_date DATE
"""
_PRESENCE_SCHEMA = "slot TIMESTAMP, zone_name STRING, player_id STRING, event_count BIGINT, slot_date DATE"


def start_zone_activity(
    log: Log,
    table_path: str,
    state_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a query that counts events and players per zone and sliding window, with no limit on late data.

    Distinct counts are not additive across batches, so the table at ``state_path`` records the players in
    each zone per slide interval, and each batch recomputes only the windows it affects.
    """
    events_df = parse_events(log.stream(), keep=["logged_at"]).select(
        "logged_at", "zone_name", "player_id"
    )
    spark = events_df.sparkSession
    activity_table = Table(spark, table_path).create(
        _ACTIVITY_SCHEMA, partition_by="window_date"
    )
    presence_table = Table(spark, state_path).create(
        _PRESENCE_SCHEMA, partition_by="slot_date"
    )

    def write_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        if presence_table.resume().holds(marker):
            return
        with cached(_aggregate_presence(batch_df)) as incoming_df:
            stored_df = read_rows_in_window(
                presence_table, incoming_df, "slot", WINDOW_SECONDS, WINDOW_SECONDS
            )
            upsert(
                activity_table,
                _aggregate_affected_windows(incoming_df, stored_df),
                marker,
                keys=["window_start", "zone_name"],
            )
            # Write the state last so that a replayed batch never double-counts its own rows.
            append_compacting(presence_table, incoming_df, marker)

    return start_batches(events_df, write_batch, checkpoint, trigger)


def _aggregate_presence(events_df: DataFrame) -> DataFrame:
    return (
        events_df.groupBy(
            clock.period_start("logged_at", SLIDE_SECONDS).alias("slot"),
            "zone_name",
            "player_id",
        )
        .agg(F.count("*").alias("event_count"))
        .withColumn("slot_date", clock.utc_date("slot"))
    )


def _aggregate_affected_windows(
    incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    window = F.window("slot", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    return (
        incoming_df.withColumn("is_new", F.lit(True))
        .unionByName(stored_df.withColumn("is_new", F.lit(False)))
        .groupBy(window.start.alias("window_start"), "zone_name")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count_distinct("player_id").alias("player_count"),
            F.bool_or("is_new").alias("touched"),
        )
        .filter("touched")
        .drop("touched")
        .withColumn("window_date", clock.utc_date("window_start"))
    )
