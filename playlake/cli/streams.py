"""CLI commands for streaming jobs, which run until stopped or, with ``--once``, until available data is processed."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlake.cli.options import LAKE_OPTIONS, LOG_OPTIONS, Command, open_log_from_args
from playlake.operators.traffic import DRAIN_SECONDS
from playlake.schema import REQUEST_SCHEMA
from playlake.sources.files import stream_files
from playlake.sources.table import Table
from playlake.streaming import aggregates, ingest, players, routes
from playlake.streaming.archive import (
    make_buffer_cleaner,
    start_archive_loader,
    start_drain,
    stream_buffer,
)
from playlake.streaming.delivery import start_delivery_match
from playlake.streaming.metrics import recording_batches
from playlake.streaming.report import start_live_report
from playlake.streaming.runner import (
    Stage,
    run_available_now,
    processing_time_trigger,
    run_until_stopped,
    stop_on_signal,
)
from playlake.streaming.sessions import start_player_sessions
from playlake.streaming.zone_activity import start_zone_activity

STREAM_OPTIONS = ("checkpoint", "interval", "once")
DRAIN_OPTIONS = ("buffer", "archive", "clear", *STREAM_OPTIONS)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the log into the lake."""
    options = {
        "start": args.start,
        "table_format": args.format,
        "json_names": args.json_names,
    }
    options |= {
        "by_day": args.by_day,
        "target_file_bytes": round(args.target_mib * 2**20),
    }
    writer = partial(
        ingest.start_lake_writer,
        open_log_from_args(spark, args),
        args.lake,
        args.checkpoint,
        **options
    )
    with recording_batches(spark, _metrics_table(spark, args)):
        _run_stages(args, writer)


def _ingest_distinct(spark: SparkSession, args: Namespace) -> None:
    """Stream the log into the lake, dropping duplicate events."""
    job_args = (open_log_from_args(spark, args), args.lake, args.checkpoint)
    _run_stages(
        args,
        partial(ingest.start_without_copies, *job_args, forget_after=args.forget_after),
    )


def _log_route(spark: SparkSession, args: Namespace) -> None:
    """Stream requests through the log into the lake."""
    job_args = (
        _read_request_stream(spark, args),
        open_log_from_args(spark, args),
        args.lake,
        args.checkpoint,
    )
    stages = routes.log_route(*job_args, coerce=args.coerce, by_day=args.by_day)
    with recording_batches(spark, _metrics_table(spark, args)):
        _run_stages(args, *stages)


def _buffer_route(spark: SparkSession, args: Namespace) -> None:
    """Stream requests through the buffer into the archive."""
    job_args = (
        _read_request_stream(spark, args),
        args.buffer,
        args.archive,
        args.checkpoint,
    )
    _run_stages(
        args, *routes.buffer_route(*job_args, coerce=args.coerce, clear=args.clear)
    )


def _drain(spark: SparkSession, args: Namespace) -> None:
    """Drain the buffer to the archive every ten seconds, and once more on shutdown."""
    job_args = (stream_buffer(spark, args.buffer), args.archive, args.checkpoint)
    _run_stages(
        args,
        partial(
            start_drain,
            *job_args,
            clear=make_buffer_cleaner(spark, args.buffer) if args.clear else None
        ),
    )


def _load_archive(spark: SparkSession, args: Namespace) -> None:
    """Load new archive files into the lake."""
    options = {"history_path": args.history, "remember_days": args.remember_days}
    _run_stages(
        args,
        partial(
            start_archive_loader,
            spark,
            args.archive,
            args.lake,
            args.checkpoint,
            **options
        ),
    )


def _live_traffic(spark: SparkSession, args: Namespace) -> None:
    """Maintain total, accepted and rejected request counts per two-second window."""
    _run_stages(
        args,
        partial(
            aggregates.start_ingest_rounds,
            _read_request_stream(spark, args),
            args.table,
            args.checkpoint,
        ),
    )


def _live_delivery(spark: SparkSession, args: Namespace) -> None:
    """Track whether each accepted request was delivered to the log on time."""
    sources = (_read_request_stream(spark, args), open_log_from_args(spark, args))
    _run_stages(
        args,
        partial(
            start_delivery_match, *sources, args.table, args.state, args.checkpoint
        ),
    )


def _build_log_consumer_command(
    name: str, start: Callable[..., StreamingQuery], *path_options: str
) -> Command:
    """Build a command for a streaming job that takes the log, the ``path_options`` values and a checkpoint."""

    @wraps(start)
    def run(spark: SparkSession, args: Namespace) -> None:
        _run_stages(
            args,
            partial(
                start,
                open_log_from_args(spark, args),
                *map(vars(args).get, path_options),
                args.checkpoint
            ),
        )

    return Command(name, run, *LOG_OPTIONS, *path_options, *STREAM_OPTIONS)


def _read_request_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_files(spark, args.requests, REQUEST_SCHEMA)


def _metrics_table(spark: SparkSession, args: Namespace) -> Table | None:
    return Table(spark, args.metrics) if args.metrics else None


def _run_stages(args: Namespace, *stages: Stage) -> None:
    if args.once:
        run_available_now(*stages)
    else:
        with stop_on_signal() as stop:
            run_until_stopped(stages, processing_time_trigger(args.interval), stop)


COMMANDS = (
    Command(
        "ingest",
        _ingest,
        *LOG_OPTIONS,
        *LAKE_OPTIONS,
        *STREAM_OPTIONS,
        "json-names",
        "start",
        "metrics",
        "by-day",
        "target-mib"
    ),
    Command(
        "ingest-distinct",
        _ingest_distinct,
        *LOG_OPTIONS,
        "lake",
        *STREAM_OPTIONS,
        "forget-after"
    ),
    _build_log_consumer_command(
        "ingest-dead-letters", ingest.start_with_dead_letters, "lake", "quarantine"
    ),
    _build_log_consumer_command(
        "ingest-timely", ingest.start_with_late_events, "lake", "quarantine"
    ),
    _build_log_consumer_command("copy-log", ingest.start_raw_copy, "table"),
    Command(
        "log-route",
        _log_route,
        "requests",
        *LOG_OPTIONS,
        "lake",
        *STREAM_OPTIONS,
        "metrics",
        "coerce",
        "by-day"
    ),
    Command(
        "buffer-route",
        _buffer_route,
        "requests",
        *DRAIN_OPTIONS,
        "coerce",
        interval=DRAIN_SECONDS
    ),
    Command("drain", _drain, *DRAIN_OPTIONS, interval=DRAIN_SECONDS),
    Command(
        "load-archive",
        _load_archive,
        "archive",
        "lake",
        *STREAM_OPTIONS,
        "history",
        "remember-days"
    ),
    _build_log_consumer_command("live-report", start_live_report, "table", "state"),
    _build_log_consumer_command(
        "live-windows", aggregates.start_player_windows, "table"
    ),
    _build_log_consumer_command("live-sessions", start_player_sessions, "table"),
    _build_log_consumer_command("live-players", players.start_player_state, "table"),
    _build_log_consumer_command("live-zones", start_zone_activity, "table", "state"),
    _build_log_consumer_command(
        "live-alerts", players.start_score_alerts, "table", "state"
    ),
    Command("live-traffic", _live_traffic, "requests", "table", *STREAM_OPTIONS),
    Command(
        "live-delivery",
        _live_delivery,
        "requests",
        *LOG_OPTIONS,
        "table",
        "state",
        *STREAM_OPTIONS
    ),
)
