"""The two ingestion routes from requests to storage, each defined as a list of stages.

Pass a route to ``run_until_stopped`` or ``run_available_now``. Each stage has its own checkpoint under
``checkpoints``, so a restart neither drops nor duplicates events between stages. With ``coerce``, a route casts
scalars of the wrong type and forwards the coerced event instead of rejecting the request.
"""

from functools import partial

from pyspark.sql import DataFrame

from playlake.jobs.edge import publish_requests
from playlake.operators.validation import extract_accepted_entries
from playlake.sources.files import get_or_create_line_table
from playlake.sources.log import Log
from playlake.sources.table import BatchMarker
from playlake.streaming.archive import make_buffer_cleaner, start_drain, stream_buffer
from playlake.streaming.ingest import start_lake_writer
from playlake.streaming.runner import Stage, start_appending, start_batches


def log_route(
    requests_df: DataFrame,
    log: Log,
    lake_path: str,
    checkpoints: str,
    *,
    coerce: bool = False,
    by_day: bool = False,
) -> list[Stage]:
    """Build stages that validate requests, publish accepted ones to the log, and stream the log into the lake."""

    def publish_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        publish_requests(batch_df, log, marker, coerce)

    log.create()
    return [
        partial(start_batches, requests_df, publish_batch, f"{checkpoints}/edge"),
        partial(
            start_lake_writer, log, lake_path, f"{checkpoints}/lake", by_day=by_day
        ),
    ]


def buffer_route(
    requests_df: DataFrame,
    buffer_path: str,
    archive_path: str,
    checkpoints: str,
    *,
    coerce: bool = False,
    clear: bool = False,
) -> list[Stage]:
    """Build stages that validate requests, buffer accepted ones, and drain the buffer to the archive."""
    spark = requests_df.sparkSession
    entries_df = extract_accepted_entries(requests_df, coerce).selectExpr(
        "entry_text AS line_text"
    )
    drain = partial(
        start_drain, clear=make_buffer_cleaner(spark, buffer_path) if clear else None
    )
    return [
        partial(
            start_appending,
            entries_df,
            get_or_create_line_table(spark, buffer_path),
            f"{checkpoints}/edge",
        ),
        partial(
            drain,
            stream_buffer(spark, buffer_path),
            archive_path,
            f"{checkpoints}/drain",
        ),
    ]
