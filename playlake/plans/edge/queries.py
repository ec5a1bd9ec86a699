"""Queries over incoming requests, the buffer and the archive."""

from pyspark.sql import DataFrame, SparkSession

from playlake.functions.ordering import OrderedFrame, with_row_number
from playlake.jobs import edge
from playlake.jobs.archive import migrate_archive
from playlake.operators import archive_health, drift, traffic, validation
from playlake.operators.parsing import parse_wide_events, with_event_fields
from playlake.operators.reports import build_standard_report
from playlake.schema import LOG_POSITION_COLUMNS, REQUIRED_AT_EDGE
from playlake.sources.dataset import Dataset
from playlake.sources.files import read_lines
from playlake.sources.log import FileLog
from playlake.sources.scratch import new_scratch_table_path, create_workspace
from playlake.sources.table import Table
from playlake.streaming.archive import start_drain
from playlake.streaming.routes import buffer_route, log_route
from playlake.streaming.runner import AVAILABLE_NOW_TRIGGER, run_available_now

_MESSAGE_AS_TEXT = (
    "CAST(msg_key AS STRING) AS msg_key",
    "CAST(msg_value AS STRING) AS msg_value",
)


def edge_ingest_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the accepted requests to a three-partition log keyed by player, and return its records."""
    log = FileLog(spark, new_scratch_table_path(spark))
    edge.publish_requests(Dataset(spark, data_dir).requests, log)
    return log.read_traced().selectExpr(
        "source_id AS request_id", *_MESSAGE_AS_TEXT, *LOG_POSITION_COLUMNS
    )


def edge_ingest_to_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the accepted requests in a buffer, and return the validation result for every request."""
    return edge.enqueue_requests(
        Dataset(spark, data_dir).requests, new_scratch_table_path(spark)
    )


def edge_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the requests into accepted and rejected, and return the rejected ones with their reasons."""
    work_dir = create_workspace(spark)
    edge.quarantine_requests(
        Dataset(spark, data_dir).requests,
        f"{work_dir}/accepted",
        f"{work_dir}/quarantine",
    )
    return (
        Table(spark, f"{work_dir}/quarantine")
        .read()
        .select("request_id", "reasons", "body")
    )


def edge_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests per day and reason. A request with several reasons counts toward each."""
    return drift.count_rejections(Dataset(spark, data_dir).requests)


def edge_validation_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that pass validation after type coercion, with their coerced values."""
    return validation.coerce_requests(Dataset(spark, data_dir).requests)


def edge_vs_lake_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between edge validation and lake parsing."""
    return drift.compare_validation_results(Dataset(spark, data_dir).requests)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in client payloads."""
    return drift.profile_payload_fields(Dataset(spark, data_dir).requests)


def ingest_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, accepted and rejected request counts and the rate per two-second window."""
    return traffic.ingest_rounds(Dataset(spark, data_dir).requests)


def ingest_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak one-minute request rate."""
    return traffic.compute_peak_rates(Dataset(spark, data_dir).requests)


def drain_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and size in kilobytes of each ten-second drain cycle."""
    return traffic.summarize_drain_cycles(
        Dataset(spark, data_dir).read("buffer_entries")
    )


def buffer_drain_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the buffered entries to an NDJSON archive, and return its lines."""
    work_dir = create_workspace(spark)
    buffer = Dataset(spark, data_dir).stream("buffer_entries")
    start_drain(
        buffer, f"{work_dir}/archive", f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_lines(spark, f"{work_dir}/archive")


def archive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive lines that the loader skips, corrupts or only partially reads, with the reason."""
    return archive_health.find_malformed_lines(
        Dataset(spark, data_dir).read("archive_lines")
    )


def archive_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete events the loader misses because a failed append concatenated them to the previous line."""
    return archive_health.recover_embedded_events(
        Dataset(spark, data_dir).read("archive_lines")
    )


def archive_to_log_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the archive to a keyed log, and return its records with a per-player row number."""
    log = FileLog(spark, new_scratch_table_path(spark))
    migrate_archive(Dataset(spark, data_dir).read("archive_lines"), log)
    records = log.read_traced().selectExpr(
        "source_id AS line_id", *_MESSAGE_AS_TEXT, *LOG_POSITION_COLUMNS
    )
    return with_row_number(
        OrderedFrame.by(records, ["msg_key"], ["log_offset"]), "key_place"
    ).select("line_id", "msg_key", "msg_value", "key_place", *LOG_POSITION_COLUMNS)


def requests_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests through the log into a new lake, and return the standard report for that lake."""
    work_dir = create_workspace(spark)
    requests = Dataset(spark, data_dir).stream("edge_requests")
    run_available_now(
        *log_route(
            requests,
            FileLog(spark, f"{work_dir}/log"),
            f"{work_dir}/lake",
            f"{work_dir}/checkpoints",
        )
    )
    return build_standard_report(Table(spark, f"{work_dir}/lake").read())


def requests_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests through the buffer into a new archive, and return its lines."""
    work_dir = create_workspace(spark)
    requests = Dataset(spark, data_dir).stream("edge_requests")
    run_available_now(
        *buffer_route(
            requests,
            f"{work_dir}/buffer",
            f"{work_dir}/archive",
            f"{work_dir}/checkpoints",
        )
    )
    return with_event_fields(
        read_lines(spark, f"{work_dir}/archive"), "line_text", REQUIRED_AT_EDGE
    )


def lenient_ingest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both ingestion routes with type coercion, and return the coerced events from the lake and the archive."""
    work_dir = create_workspace(spark)
    requests = Dataset(spark, data_dir).stream("edge_requests")
    run_available_now(
        *log_route(
            requests,
            FileLog(spark, f"{work_dir}/log"),
            f"{work_dir}/lake",
            f"{work_dir}/log-marks",
            coerce=True,
        ),
        *buffer_route(
            requests,
            f"{work_dir}/buffer",
            f"{work_dir}/archive",
            f"{work_dir}/buffer-marks",
            coerce=True,
        ),
    )
    lake_events = (
        Table(spark, f"{work_dir}/lake")
        .read()
        .selectExpr("'lake' AS route", "*", "0 AS extra_count")
    )
    archive_events = parse_wide_events(
        read_lines(spark, f"{work_dir}/archive"), "line_text"
    ).drop("extra_json")
    return lake_events.unionByName(archive_events.selectExpr("'archive' AS route", "*"))
