"""Batch queries over the event log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.jobs import maintenance, replay, reporting, totals
from playlake.jobs.catch_up import refresh_changed_days
from playlake.jobs.compaction import list_data_files
from playlake.operators import delays, log_health, reconciliation
from playlake.operators.offsets import get_committed_offsets, get_committed_range
from playlake.operators.reports import TOP_PLAYERS, TOTAL, ReportSection
from playlake.sources.dataset import Dataset
from playlake.sources.scratch import materialize, new_scratch_table_path
from playlake.sources.upserts import BUCKET


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges that the streaming job skips."""
    return log_health.find_offset_gaps(Dataset(spark, data_dir).log.read())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag for each consumer and partition."""
    dataset = Dataset(spark, data_dir)
    return log_health.consumer_lag(dataset.log.read(), dataset.read("consumer_offsets"))


def log_key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each player's events stay in a single partition and in order."""
    return log_health.audit_key_order(Dataset(spark, data_dir).log.read())


def log_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's hourly load and most frequent key."""
    return log_health.compute_partition_load(Dataset(spark, data_dir).log.read())


def log_copy_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays between events and their duplicates, for sizing the streaming deduplication window."""
    return delays.summarize_duplicate_delays(Dataset(spark, data_dir).log.read())


def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with device clock skew, as opposed to network latency."""
    return delays.detect_clock_skew(Dataset(spark, data_dir).log.read())


def edge_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose accepted request count differs from their log record count."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_edge_with_log(dataset.requests, dataset.log.read())


def log_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose counts differ between the committed log records and the lake."""
    dataset = Dataset(spark, data_dir)
    committed_df = dataset.log.read(
        end=get_committed_offsets(dataset.read("consumer_offsets"))
    )
    return reconciliation.reconcile_log_with_lake(committed_df, dataset.lake).filter(
        "log_count != lake_count"
    )


def log_replay_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records between the lake writer's first and last checkpoints into a new table."""
    dataset = Dataset(spark, data_dir)
    start, end = get_committed_range(dataset.read("consumer_offsets"))
    return replay.replay_range(
        dataset.log, start, end, new_scratch_table_path(spark)
    ).read()


def log_replay_wider_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire log into a new table that preserves large counters and unknown fields."""
    return replay.replay_with_wider_schema(
        Dataset(spark, data_dir).log, new_scratch_table_path(spark)
    ).read()


def log_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the lake from the log and return it with the inserted rows flagged."""
    dataset = Dataset(spark, data_dir)
    lake = maintenance.bootstrap_lake(dataset.lake, new_scratch_table_path(spark))
    existing_files_df = materialize(list_data_files(lake).select("name"))
    replay.backfill(dataset.log.read(), lake)
    new_files_df = (
        list_data_files(lake)
        .join(existing_files_df, "name", "left_anti")
        .selectExpr("name", "true AS backfilled")
    )
    flagged_df = (
        lake.read()
        .selectExpr("*", "_metadata.file_name AS name")
        .join(new_files_df, "name", "left")
    )
    return flagged_df.drop("name").fillna(False, ["backfilled"])


def lake_refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date-partitioned lake and its reports, refresh both from the log, and return a daily summary."""
    dataset = Dataset(spark, data_dir)
    reports_path = new_scratch_table_path(spark)
    lake = maintenance.bootstrap_lake(
        dataset.lake, new_scratch_table_path(spark), by_day=True
    )
    initial_counts_df = materialize(lake.read().groupBy("event_date").count())
    reports = reporting.store_daily_reports(lake.read(), reports_path)
    refresh_changed_days(
        dataset.log,
        get_committed_offsets(dataset.read("consumer_offsets")),
        lake.path,
        reports_path,
    )

    def select_top_ranked(section: ReportSection, *columns: str) -> DataFrame:
        return (
            reports.read()
            .filter(f"report_section = '{section.name}' AND place = 1")
            .selectExpr(*columns)
        )

    metric_dfs = [
        lake.read().selectExpr("event_date", "1 AS stored", "1 AS added"),
        initial_counts_df.selectExpr("event_date", "-count AS added"),
        select_top_ranked(TOTAL, "event_date", "amount AS reported_events"),
        select_top_ranked(
            TOP_PLAYERS, "event_date", "group_name AS top_player", "amount AS top_score"
        ),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy("event_date")
        .agg(
            F.sum("stored").alias("event_count"),
            F.sum("added").alias("new_events"),
            *(
                F.max(name).alias(name)
                for name in ("reported_events", "top_player", "top_score")
            ),
        )
    )


def player_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize player totals from the lake, refresh them incrementally from the log, and return the result."""
    dataset = Dataset(spark, data_dir)
    table = totals.initialize_totals(
        dataset.lake,
        get_committed_offsets(dataset.read("consumer_offsets")),
        new_scratch_table_path(spark),
    )
    totals.refresh_totals(dataset.log, table)
    return table.read().drop(BUCKET)
