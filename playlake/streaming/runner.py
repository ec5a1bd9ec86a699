"""Start, stop and restart streaming queries with exactly-once semantics for each micro-batch."""

import signal
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlake.jobs.compaction import TARGET_FILE_BYTES, compact
from playlake.jobs.maintenance import align_to_lake_schema
from playlake.session import default_settings, get_parallelism
from playlake.sources.scratch import cached
from playlake.sources.table import BatchMarker, Table

Trigger = Mapping[str, str | bool]

# A callable that starts a streaming query with the given trigger.
Stage = Callable[[Trigger], StreamingQuery]

# Start each micro-batch as soon as the previous one finishes, until stopped.
DEFAULT_TRIGGER: Trigger = {"processingTime": "0 seconds"}

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Number of micro-batches between compactions of the tables a stream appends to.
COMPACT_EVERY = 50

_COMPACTED_AT = "compacted_at"

# Keep streaming state on disk rather than on the heap, checkpoint only the changes, and skip the
# extra lookup per key that tracking the row count requires.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def processing_time_trigger(seconds: float) -> Trigger:
    """Return a trigger that processes the backlog immediately, then new data at a fixed interval."""
    return {"processingTime": f"{round(seconds * 1_000)} milliseconds"}


def start_batches(
    stream: DataFrame,
    write: Callable[[DataFrame, BatchMarker], object],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write`` with each micro-batch and a marker for detecting replays after a restart.

    The marker uses the query ID stored in the checkpoint, so a new checkpoint counts as a new writer even
    if it reuses an old path.
    """
    spark = stream.sparkSession

    def write_with_marker(batch_df: DataFrame, batch_id: int) -> None:
        write(
            batch_df,
            BatchMarker(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    writer = (
        stream.writeStream.foreachBatch(write_with_marker)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    settings = {
        **_STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    with default_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint)


def start_appending(
    stream: DataFrame, table: Table, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that appends a stateless stream to a table."""
    return start_batches(stream, partial(append_compacting, table), checkpoint, trigger)


def start_fan_out_query(
    stream: DataFrame,
    conditions_by_table: Mapping[Table, Column],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that appends the rows matching each table's condition, projected to that table's schema.

    After a failure between table writes, the replayed batch is written only to tables that have not committed it.
    """

    def write_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        with cached(batch_df):
            for table, condition in conditions_by_table.items():
                aligned_df = align_to_lake_schema(table, batch_df.filter(condition))
                append_compacting(
                    table, aligned_df.selectExpr(*table.layout.schema.names), marker
                )

    return start_batches(stream, write_batch, checkpoint, trigger)


def append_compacting(
    table: Table,
    rows: DataFrame,
    mark: BatchMarker,
    compact_every: int | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Append a batch and periodically compact the table to keep small files from accumulating."""
    table.append(rows, mark)
    progress = table.resume()
    batches_since_compaction = progress.writes - progress.notes.get(_COMPACTED_AT, 0)
    if not table.layout.append_only and batches_since_compaction >= (
        compact_every or COMPACT_EVERY
    ):
        compact(table, target_file_bytes)
        table.annotate({_COMPACTED_AT: table.resume().writes})


def start_stateful_query(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "update",
    write: Callable[[Table, DataFrame, BatchMarker], object] = append_compacting,
) -> StreamingQuery:
    """Start a query that writes the updates of a stateful stream to a table."""

    def write_changes(batch_df: DataFrame, marker: BatchMarker) -> None:
        if table.resume().holds(marker):
            # This batch is already committed, but Spark's state advances only if the batch is computed.
            batch_df.write.save(format="noop", mode="append")
        else:
            write(table, batch_df, marker)

    return start_batches(stream, write_changes, checkpoint, trigger, output_mode)


def run_available_now(*stages: Stage) -> None:
    """Run the stages sequentially, each processing all available data."""
    for stage in stages:
        stage(AVAILABLE_NOW_TRIGGER).awaitTermination()


def run_until_stopped(
    stages: Sequence[Stage], trigger: Trigger, stop: threading.Event
) -> None:
    """Run the stages concurrently until ``stop`` is set, then drain each one in order.

    If a stage fails, the others are stopped and its error is raised; a restart resumes from the checkpoints.
    """
    queries = []
    try:
        for stage in stages:
            queries.append(stage(trigger))
        while all(query.isActive for query in queries) and not stop.wait(0.5):
            pass
    finally:
        for query in queries:
            query.stop()
    if not stop.is_set():
        for query in queries:
            query.awaitTermination()
    run_available_now(*stages)


@contextmanager
def stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that SIGTERM and SIGINT set, instead of terminating the process, within the context."""
    stop = threading.Event()
    signals = (signal.SIGTERM, signal.SIGINT)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set()) for signum in signals
    }
    try:
        yield stop
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
