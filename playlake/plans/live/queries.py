"""Streaming jobs over the dataset. Each processes all available data and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.jobs.maintenance import bootstrap_lake
from playlake.operators.offsets import get_committed_offsets
from playlake.schema import LOG_POSITION_COLUMNS
from playlake.sources.dataset import Dataset
from playlake.sources.scratch import create_workspace
from playlake.sources.table import Table
from playlake.streaming import aggregates, ingest, players
from playlake.streaming.delivery import start_delivery_match
from playlake.streaming.report import start_live_report
from playlake.streaming.runner import AVAILABLE_NOW_TRIGGER
from playlake.streaming.sessions import start_player_sessions
from playlake.streaming.zone_activity import start_zone_activity


class _StreamRunContext:
    """Input dataset and scratch paths for a streaming job's main table, side table and checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.data = Dataset(spark, data_dir)
        self.log = self.data.log
        work_dir = create_workspace(spark)
        self.table = f"{work_dir}/table"
        self.side = f"{work_dir}/side"
        self.checkpoint = f"{work_dir}/checkpoint"

    def read(self, path: str) -> DataFrame:
        """Read the table at ``path``, dropping its partition column if it has one."""
        table = Table(self.data.spark, path)
        return table.read().drop(*filter(None, [table.layout.partition_by]))


def stream_log_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into an empty lake."""
    ctx = _StreamRunContext(spark, data_dir)
    ingest.start_lake_writer(
        ctx.log, ctx.table, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion into a copy of the lake from its writer's committed offsets."""
    ctx = _StreamRunContext(spark, data_dir)
    bootstrap_lake(ctx.data.lake, ctx.table)
    offsets = get_committed_offsets(ctx.data.read("consumer_offsets"))
    ingest.start_lake_writer(
        ctx.log, ctx.table, ctx.checkpoint, AVAILABLE_NOW_TRIGGER, start=offsets
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a lake, and return the dead-letter records that parsing dropped or corrupted."""
    ctx = _StreamRunContext(spark, data_dir)
    ingest.start_with_dead_letters(
        ctx.log, ctx.table, ctx.side, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.side)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream on-time log events into a lake, and return the events routed to the late-events table."""
    ctx = _StreamRunContext(spark, data_dir)
    ingest.start_with_late_events(
        ctx.log, ctx.table, ctx.side, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.side).select(
        *LOG_POSITION_COLUMNS, "player_id", "reason", "delay_ms"
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a lake, deduplicating events."""
    ctx = _StreamRunContext(spark, data_dir)
    ingest.start_without_copies(
        ctx.log, ctx.table, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_two_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lake and raw consumers concurrently on one log, and return their counts and offset ranges per partition."""
    ctx = _StreamRunContext(spark, data_dir)
    consumers = [
        ingest.start_lake_writer(
            ctx.log,
            ctx.table,
            f"{ctx.checkpoint}/lake",
            AVAILABLE_NOW_TRIGGER,
            keep_position=True,
        ),
        ingest.start_raw_copy(
            ctx.log, ctx.side, f"{ctx.checkpoint}/raw", AVAILABLE_NOW_TRIGGER
        ),
    ]
    for consumer in consumers:
        consumer.awaitTermination()
    return (
        ctx.read(ctx.table)
        .selectExpr("'lake' AS consumer_name", *LOG_POSITION_COLUMNS)
        .union(ctx.read(ctx.side).selectExpr("'raw'", *LOG_POSITION_COLUMNS))
        .groupBy("consumer_name", "log_partition")
        .agg(
            F.count("*").alias("record_count"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )


def stream_live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five-section report from the log."""
    ctx = _StreamRunContext(spark, data_dir)
    start_live_report(
        ctx.log, ctx.table, ctx.side, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_ingest_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update total, accepted and rejected request counts per two-second window."""
    ctx = _StreamRunContext(spark, data_dir)
    requests = ctx.data.stream("edge_requests")
    aggregates.start_ingest_rounds(
        requests, ctx.table, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_player_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each player's metrics per one-minute event-time window."""
    ctx = _StreamRunContext(spark, data_dir)
    aggregates.start_player_windows(
        ctx.log, ctx.table, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each zone's event and player counts over ten-minute sliding windows."""
    ctx = _StreamRunContext(spark, data_dir)
    start_zone_activity(
        ctx.log, ctx.table, ctx.side, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update player sessions, merging them when a late event bridges the gap."""
    ctx = _StreamRunContext(spark, data_dir)
    start_player_sessions(
        ctx.log, ctx.table, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each score that is inconsistent with the player's previous score."""
    ctx = _StreamRunContext(spark, data_dir)
    players.start_score_alerts(
        ctx.log, ctx.table, ctx.side, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted request's event was logged within one minute."""
    ctx = _StreamRunContext(spark, data_dir)
    requests = ctx.data.stream("edge_requests")
    start_delivery_match(
        requests, ctx.log, ctx.table, ctx.side, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)


def player_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each player's latest score and zone from the lake, and upsert them from the log."""
    ctx = _StreamRunContext(spark, data_dir)
    players.seed_player_state(ctx.data.lake, ctx.table)
    players.start_player_state(
        ctx.log, ctx.table, ctx.checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ctx.read(ctx.table)
