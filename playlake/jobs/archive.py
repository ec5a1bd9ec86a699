"""Exports events to an NDJSON archive and migrates legacy archives to the log."""

from pyspark.sql import DataFrame

from playlake.operators.event_time import with_event_time
from playlake.operators.parsing import parse_events, to_json_lines
from playlake.sources.files import get_or_create_line_table
from playlake.sources.log import Log
from playlake.sources.table import BatchMarker, Table


def export_lake(
    events: DataFrame, archive_path: str, batch_marker: BatchMarker | None = None
) -> Table:
    """Append lake rows to an archive as one JSON event per line."""
    archive = get_or_create_line_table(events.sparkSession, archive_path)
    archive.append(to_json_lines(events), batch_marker)
    return archive


def migrate_archive(
    lines: DataFrame, log: Log, batch_marker: BatchMarker | None = None
) -> None:
    """Publish every archive line that contains an event, unchanged and in chronological order per player.

    Events are sorted by event time, nulls last. The drain job writes its newest event first, so ties are
    broken by descending line ID.
    """
    events = with_event_time(
        parse_events(lines, "line_text", keep=["line_id", "line_text"])
    )
    messages = events.selectExpr(
        "player_id AS msg_key",
        "line_text AS msg_value",
        "current_timestamp() AS logged_at",
        "line_id AS source_id",
        "event_time IS NULL AS lacks_time",
        "event_time",
        "~line_id AS lines_backwards",
    )
    log.publish(
        messages,
        order=["lacks_time", "event_time", "lines_backwards"],
        mark=batch_marker,
    )
