"""CLI commands that run a single batch job and exit."""

import sys
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.cli.options import (
    LAKE_OPTIONS,
    LOG_OPTIONS,
    Command,
    read_lake_from_args,
    open_log_from_args,
    get_batch_marker,
)
from playlake.jobs import (
    archive,
    compaction,
    edge,
    maintenance,
    replay,
    reporting,
    retention,
    totals,
)
from playlake.jobs.catch_up import refresh_changed_days
from playlake.plans.catalog import get_all_queries
from playlake.schema import ARCHIVE_LINE_SCHEMA, REQUEST_SCHEMA
from playlake.sources.files import read_files
from playlake.sources.table import Table
from playlake.streaming.players import seed_player_state


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print the five-section report over the whole lake."""
    reporting.run_report(spark, args.lake, args.format)


def _daily_report(spark: SparkSession, args: Namespace) -> None:
    """Write a report for each event date, or recompute a single date."""
    reporting.store_daily_reports(
        read_lake_from_args(spark, args), args.table, args.date
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Validate requests and publish the accepted ones to the log."""
    edge.publish_requests(
        _read_requests(spark, args),
        open_log_from_args(spark, args),
        get_batch_marker(args),
        args.coerce,
    )


def _enqueue(spark: SparkSession, args: Namespace) -> None:
    """Validate requests and queue the accepted ones in the buffer."""
    validated_df = edge.enqueue_requests(
        _read_requests(spark, args), args.buffer, get_batch_marker(args), args.coerce
    )
    validated_df.groupBy("status_code").count().show()


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split requests into accepted and quarantine tables, recording rejection reasons."""
    edge.quarantine_requests(
        _read_requests(spark, args),
        args.accepted,
        args.quarantine,
        get_batch_marker(args),
    )


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy a lake of plain files into a table that streams can append to."""
    maintenance.bootstrap_lake(
        read_lake_from_args(spark, args), args.table, args.by_day
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a table or a plain Parquet directory."""
    stats = compaction.compact(Table(spark, args.table), round(args.target_mib * 2**20))
    print(
        f"{stats.files_before} files of {stats.bytes_before:,} bytes before, {stats.files_after} after"
    )


def _refresh_days(spark: SparkSession, args: Namespace) -> None:
    """Load new log events into a date-partitioned lake and recompute reports for the affected dates."""
    refresh_changed_days(
        open_log_from_args(spark, args), args.start or {}, args.lake, args.table
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up events before the cutoff date into stored totals, delete them, and print the all-time report."""
    retention.expire_events(spark, args.lake, args.table, args.cutoff)
    reporting.print_report(
        retention.all_time_report(spark, args.lake, args.table), sys.stdout
    )


def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Write the lake's deduplicated events to a new table."""
    maintenance.deduplicate(read_lake_from_args(spark, args), args.table)


def _publish_by_day(spark: SparkSession, args: Namespace) -> None:
    """Publish the lake partitioned by event date."""
    maintenance.publish_by_day(read_lake_from_args(spark, args), args.table)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Append the lake's events to an NDJSON archive."""
    archive.export_lake(
        read_lake_from_args(spark, args), args.archive, get_batch_marker(args)
    )


def _migrate_archive(spark: SparkSession, args: Namespace) -> None:
    """Migrate a legacy archive to the log, in event order for each player."""
    lines_df = read_files(spark, args.lines, ARCHIVE_LINE_SCHEMA)
    archive.migrate_archive(
        lines_df, open_log_from_args(spark, args), get_batch_marker(args)
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay an offset range of the log into a new table."""
    replay.replay_range(
        open_log_from_args(spark, args), args.start, args.end, args.table
    )


def _replay_wide(spark: SparkSession, args: Namespace) -> None:
    """Replay the log into a new table whose wider schema preserves large counters and unknown fields."""
    replay.replay_with_wider_schema(open_log_from_args(spark, args), args.table)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill log events that are missing from the lake."""
    replay.backfill(
        open_log_from_args(spark, args).read(args.start, args.end),
        Table(spark, args.lake),
    )


def _seed_players(spark: SparkSession, args: Namespace) -> None:
    """Initialize the live-players state table from the lake."""
    seed_player_state(read_lake_from_args(spark, args), args.table)


def _refresh_totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update player totals from the log; the first run reads the lake, which ends at --start."""
    table = totals.initialize_totals(
        read_lake_from_args(spark, args), args.start or {}, args.table
    )
    totals.refresh_totals(open_log_from_args(spark, args), table)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset directory."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        for (line,) in result.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_files(spark, args.requests, REQUEST_SCHEMA)


COMMANDS = (
    Command("report", _report, *LAKE_OPTIONS),
    Command("daily-report", _daily_report, *LAKE_OPTIONS, "table", "date"),
    Command("publish", _publish, "requests", *LOG_OPTIONS, "run-id", "coerce"),
    Command("enqueue", _enqueue, "requests", "buffer", "run-id", "coerce"),
    Command("quarantine", _quarantine, "requests", "accepted", "quarantine", "run-id"),
    Command("adopt", _adopt, *LAKE_OPTIONS, "table", "by-day"),
    Command("compact", _compact, "table", "target-mib"),
    Command("refresh-days", _refresh_days, *LOG_OPTIONS, "lake", "table", "start"),
    Command("expire", _expire, "lake", "table", "cutoff"),
    Command("dedup", _dedup, *LAKE_OPTIONS, "table"),
    Command("publish-by-day", _publish_by_day, *LAKE_OPTIONS, "table"),
    Command("export", _export, *LAKE_OPTIONS, "archive", "run-id"),
    Command("migrate-archive", _migrate_archive, "lines", *LOG_OPTIONS, "run-id"),
    Command("replay", _replay, *LOG_OPTIONS, "table", "start", "end"),
    Command("replay-wide", _replay_wide, *LOG_OPTIONS, "table"),
    Command("backfill", _backfill, *LOG_OPTIONS, "lake", "start", "end"),
    Command("seed-players", _seed_players, *LAKE_OPTIONS, "table"),
    Command(
        "refresh-totals", _refresh_totals, *LAKE_OPTIONS, *LOG_OPTIONS, "table", "start"
    ),
    Command("query", _query, "name", "data", "out"),
)
