"""Ingest service jobs that validate requests and forward the accepted ones.

With ``coerce``, scalars of the wrong type are cast and forwarded instead of rejected.
"""

from pyspark.sql import DataFrame

from playlake.operators.validation import (
    extract_accepted_entries,
    validate_requests,
    with_entries,
)
from playlake.sources.files import get_or_create_line_table
from playlake.sources.log import Log
from playlake.sources.scratch import materialize
from playlake.sources.table import BatchMarker, get_or_create_table


def publish_requests(
    requests: DataFrame,
    log: Log,
    marker: BatchMarker | None = None,
    coerce: bool = False,
) -> None:
    """Publish accepted events keyed by player, in arrival order per player."""
    # A sort scans its input twice to compute range boundaries. Sorting first avoids running validation twice
    # and lets the log's own sort skip its shuffle.
    messages = extract_accepted_entries(
        requests.orderBy("received_at", "request_id"), coerce
    ).selectExpr(
        "player_id AS msg_key",
        "entry_text AS msg_value",
        "received_at AS logged_at",
        "request_id AS source_id",
    )
    log.publish(messages, order=["logged_at", "source_id"], mark=marker)


def enqueue_requests(
    requests: DataFrame,
    buffer_path: str,
    marker: BatchMarker | None = None,
    coerce: bool = False,
) -> DataFrame:
    """Enqueue accepted events for the drain job and return each request's status code and entry."""
    results = materialize(
        with_entries(requests, coerce).select("request_id", "status_code", "entry_text")
    )
    entries = results.filter("entry_text IS NOT NULL").selectExpr(
        "entry_text AS line_text"
    )
    get_or_create_line_table(requests.sparkSession, buffer_path).append(entries, marker)
    return results


def quarantine_requests(
    requests: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    marker: BatchMarker | None = None,
) -> None:
    """Route requests to the accepted or quarantine table. Quarantined rows include the body and rejection reasons.

    Each table is written in a separate pass because a batch can be far too large to cache. Pass ``marker`` to
    make retries idempotent: a table that has already committed the batch skips it.
    """
    validated = validate_requests(requests)
    accepted = validated.filter("accepted").select(*requests.columns)
    rejected = validated.filter("NOT accepted").drop("accepted")
    get_or_create_table(accepted, accepted_path).append(accepted, marker)
    get_or_create_table(rejected, quarantine_path).append(rejected, marker)
