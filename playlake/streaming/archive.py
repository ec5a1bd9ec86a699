"""Streaming jobs for buffered ingestion: drain the buffer to an NDJSON archive, then load it into the lake."""

import logging
from collections.abc import Callable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.jobs.maintenance import align_to_lake_schema
from playlake.operators.parsing import parse_events
from playlake.operators.traffic import DRAIN_SECONDS, drain_volume_aggregates
from playlake.sources.files import LINE_SCHEMA, get_or_create_line_table, stream_lines
from playlake.sources.lake import get_or_create_lake_table
from playlake.sources.storage import Storage
from playlake.sources.table import BatchMarker, Table
from playlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_compacting,
    processing_time_trigger,
    start_appending,
    start_batches,
)

logger = logging.getLogger(__name__)

DRAIN_TRIGGER = processing_time_trigger(DRAIN_SECONDS)

# Removes the given files from a buffer or an archive.
BufferCleaner = Callable[[list[str]], None]

# By default Spark skips files with a timestamp over a week old, such as restored archive files.
MAX_FILE_AGE_DAYS = 36_500


def stream_buffer(spark: SparkSession, buffer_path: str) -> DataFrame:
    """Stream the entries queued in a buffer directory as ``entry_text`` and ``file_path`` columns."""
    lines = stream_lines(spark, buffer_path, ignoreMissingFiles="true")
    return lines.selectExpr("line_text AS entry_text", "_metadata.file_path")


def make_buffer_cleaner(spark: SparkSession, buffer_path: str) -> BufferCleaner:
    """Return a function that moves drained files out of a buffer and into its retired files directory."""
    storage = Storage(spark, buffer_path)
    retired_path = Table(spark, buffer_path).retired_path

    def retire_files(files: list[str]) -> None:
        target_dir = f"{retired_path}/drained-{uuid4().hex}"
        for index, file in enumerate(map(unquote, files)):
            storage.move(file, f"{target_dir}/{index}-{file.rpartition('/')[2]}")

    return retire_files


def start_drain(
    buffer: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: Trigger = DRAIN_TRIGGER,
    *,
    clear: BufferCleaner | None = None,
) -> StreamingQuery:
    """Append each ``entry_text`` of the buffer stream to the archive as one line, starting with the backlog.

    An entry is considered drained only after its line is written, so a failed batch loses no data. Entries
    are not parsed, but raw line breaks are replaced with spaces to keep each entry on one line.

    ``clear`` (see ``make_buffer_cleaner``) receives exactly the files that a batch archived, so entries added
    in the meantime stay in the buffer. If a batch fails between archiving and cleanup, the retry only cleans up.
    """
    archive = get_or_create_line_table(buffer.sparkSession, archive_path)

    def drain_batch(entries: DataFrame, mark: BatchMarker) -> None:
        if not (archive.resume().holds(mark) or entries.isEmpty()):
            metrics = Observation()
            archive.append(
                entries_to_lines(entries.observe(metrics, *drain_volume_aggregates())),
                mark,
            )
            logger.info(
                "drained %d events, %.1f KB",
                metrics.get["event_count"],
                metrics.get["byte_count"] / 1024,
            )
        if clear:
            clear(_list_batch_files(entries))

    return start_batches(
        buffer if clear else buffer.select("entry_text"),
        drain_batch,
        checkpoint,
        trigger,
    )


def entries_to_lines(entries: DataFrame) -> DataFrame:
    """Convert ``entry_text`` to ``line_text`` by replacing line breaks with spaces."""
    single_line = F.replace(
        F.replace("entry_text", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    return entries.select(single_line.alias("line_text"))


def start_archive_loader(
    spark: SparkSession,
    archive_path: str,
    lake_path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    *,
    history_path: str | None = None,
    remember_days: int = MAX_FILE_AGE_DAYS,
) -> StreamingQuery:
    """Incrementally load events from new archive files into the lake, skipping malformed lines.

    If ``history_path`` is set, all lines, including malformed ones, are appended to that auto-compacted NDJSON
    directory and the loaded files are retired. Only pending files remain in the archive, so listing it stays cheap.

    Loaded file names are tracked for ``remember_days``. A file whose timestamp is older than the newest file's
    by more than that is skipped and left in place.
    """
    lake = get_or_create_lake_table(spark, lake_path)
    options = {"maxFileAge": f"{remember_days}d"}

    def parse_lake_events(lines: DataFrame) -> DataFrame:
        return align_to_lake_schema(lake, parse_events(lines, "line_text"))

    if history_path is None:
        return start_appending(
            parse_lake_events(stream_lines(spark, archive_path, **options)),
            lake,
            checkpoint,
            trigger,
        )
    history_table = Table(spark, history_path).create(LINE_SCHEMA, file_format="text")
    retire_files = make_buffer_cleaner(spark, archive_path)

    def load_batch(batch: DataFrame, mark: BatchMarker) -> None:
        append_compacting(lake, parse_lake_events(batch), mark)
        append_compacting(history_table, batch.select("line_text"), mark)
        retire_files(_list_batch_files(batch))

    pending_lines = stream_lines(
        spark, archive_path, ignoreMissingFiles="true", **options
    )
    return start_batches(
        pending_lines.select("line_text", "_metadata.file_path"),
        load_batch,
        checkpoint,
        trigger,
    )


def _list_batch_files(batch: DataFrame) -> list[str]:
    return [file for (file,) in batch.select("file_path").distinct().collect()]
