"""Reconciles the request stream with the log stream to find accepted events that were not logged in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions import clock
from playlake.operators.reconciliation import (
    DELIVERY_TIMEOUT_SECONDS,
    match_deliveries,
    build_delivery_observations,
)
from playlake.schema import DELIVERY_KEY
from playlake.sources.log import Log
from playlake.sources.scratch import cached
from playlake.sources.table import BatchMarker, Table, get_or_create_table
from playlake.sources.upserts import upsert
from playlake.streaming.lookback import filter_to_window_hours, read_rows_in_window
from playlake.streaming.runner import (
    DEFAULT_TRIGGER,
    Trigger,
    append_compacting,
    start_batches,
)

_DELIVERY_STATUS_SCHEMA = "request_id BIGINT, delivered BOOLEAN, first_logged_at TIMESTAMP, received_date DATE"


def start_delivery_match(
    requests: DataFrame,
    log: Log,
    table_path: str,
    state_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    *,
    within_seconds: int = DELIVERY_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Maintain a delivery status per accepted request, updating it if the matching log record arrives later.

    A stream-stream outer join would delay the latest results, drop late data, and produce a cross product
    of duplicate events. Instead, both sides are stored in the table at ``state_path``, and each batch
    re-evaluates only the requests that match its delivery keys and hours.
    """
    observations = build_delivery_observations(requests, log.stream()).withColumn(
        "seen_date", clock.utc_date("seen_at")
    )
    status_table = Table(observations.sparkSession, table_path).create(
        _DELIVERY_STATUS_SCHEMA, partition_by="received_date"
    )
    state_table = get_or_create_table(
        observations, state_path, partition_by="seen_date"
    )

    def write_batch(batch: DataFrame, mark: BatchMarker) -> None:
        if state_table.resume().holds(mark):
            return
        with cached(batch):
            with cached(
                _find_affected_observations(state_table, batch, within_seconds)
            ) as existing:
                status_updates = match_deliveries(
                    batch.unionByName(existing), within_seconds
                )
                upsert(status_table, status_updates, mark, keys=["request_id"])
            # Write the state last so a retried batch never reads back its own rows.
            append_compacting(state_table, batch, mark)

    return start_batches(observations, write_batch, checkpoint, trigger)


def _find_affected_observations(
    state_table: Table, batch: DataFrame, within_seconds: int
) -> DataFrame:
    """Return the stored requests whose status the batch can change, plus the log records needed for matching."""
    # A request at the end of an hour may match a record up to `within_seconds` after that hour.
    candidates = read_rows_in_window(
        state_table, batch, "seen_at", within_seconds, clock.HOUR + within_seconds
    )
    observations = filter_to_window_hours(
        candidates, batch, "seen_at", within_seconds, 0, exempt=F.isnull("request_id")
    )
    return observations.join(
        batch.select(*DELIVERY_KEY).distinct(), list(DELIVERY_KEY), "left_semi"
    )
