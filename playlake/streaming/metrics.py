"""Per-batch throughput metrics for the lake writer, collected without an extra pass over the data."""

import logging
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from playlake.functions.frames import create_small_dataframe
from playlake.sources.table import BatchMarker, Table
from playlake.streaming.runner import append_compacting

logger = logging.getLogger(__name__)

THROUGHPUT_SCHEMA = """
    batch_id BIGINT, started_at TIMESTAMP, input_rows BIGINT, written_rows BIGINT, dropped_rows BIGINT,
    duration_ms BIGINT, events_per_second DOUBLE
"""

_EVENTS = "events"
_LAST_REPORT_SECONDS = 120


class BatchThroughput(NamedTuple):
    """Throughput metrics for one micro-batch of the lake writer."""

    batch_id: int
    started_at: datetime
    input_rows: int
    written_rows: int
    dropped_rows: int
    duration_ms: int
    events_per_second: float


def observe_event_count(events: DataFrame) -> DataFrame:
    """Add the event count to each batch's progress report as an observed metric."""
    return events.observe(_EVENTS, F.count("*").alias("events"))


def throughput_of(progress: StreamingQueryProgress) -> BatchThroughput | None:
    """Extract the lake writer's metrics from a progress report. Returns ``None`` for idle or unrelated queries."""
    if _EVENTS not in progress.observedMetrics:
        return None
    written_rows = progress.observedMetrics[_EVENTS]["events"]
    duration_ms = progress.durationMs["triggerExecution"]
    return BatchThroughput(
        batch_id=progress.batchId,
        started_at=datetime.fromisoformat(progress.timestamp),
        input_rows=progress.numInputRows,
        written_rows=written_rows,
        dropped_rows=progress.numInputRows - written_rows,
        duration_ms=duration_ms,
        events_per_second=1_000 * written_rows / max(duration_ms, 1),
    )


def build_throughput_report(
    spark: SparkSession, reports: Iterable[StreamingQueryProgress]
) -> DataFrame:
    """Return one row of metrics per batch in the progress reports, such as a query's ``recentProgress``."""
    return create_small_dataframe(
        spark,
        [metrics for metrics in map(throughput_of, reports) if metrics],
        THROUGHPUT_SCHEMA,
    )


@contextmanager
def recording_batches(
    spark: SparkSession, table: Table | None = None
) -> Iterator[None]:
    """Log batch metrics for lake writers that run in this context, and append them to ``table`` if given."""
    recorder = _BatchRecorder(table.create(THROUGHPUT_SCHEMA) if table else None)
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        try:
            recorder.wait_for_last_reports()
        finally:
            spark.streams.removeListener(recorder)


class _BatchRecorder(StreamingQueryListener):
    def __init__(self, table: Table | None) -> None:
        self._table = table
        self._ended: dict[UUID, threading.Event] = {}
        self._failure: Exception | None = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._ended[event.runId] = threading.Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if metrics := throughput_of(progress):
            logger.info(
                "wrote %d events, dropped %d records",
                metrics.written_rows,
                metrics.dropped_rows,
            )
            if self._table:
                mark = BatchMarker(str(progress.id), metrics.batch_id)
                try:
                    append_compacting(
                        self._table,
                        build_throughput_report(self._table.spark, [progress]),
                        mark,
                    )
                except Exception as exc:
                    # Spark only logs listener exceptions, so save this one to re-raise later.
                    self._failure = exc

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._ended.setdefault(event.runId, threading.Event()).set()

    def wait_for_last_reports(self) -> None:
        """Wait for each query's termination event, which Spark delivers asynchronously after its last report."""
        for terminated in list(self._ended.values()):
            if not terminated.wait(_LAST_REPORT_SECONDS):
                raise TimeoutError(
                    "a stream has not reported its end, so the figures may lack batches"
                )
        if self._failure:
            raise self._failure
