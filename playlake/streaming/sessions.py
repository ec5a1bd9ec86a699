"""Streaming sessionization of player events. Late events can extend or merge sessions at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions import clock
from playlake.operators.parsing import parse_events
from playlake.operators.sessions import (
    SESSION_GAP_SECONDS,
    aggregate_activity_spans,
    assign_session_numbers,
    session_aggregates,
)
from playlake.sources.log import Log
from playlake.sources.scratch import cached
from playlake.sources.table import BatchMarker, Table
from playlake.streaming.lookback import find_days_in_window
from playlake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_batches

_LONGEST_SECONDS_KEY = "longest_seconds"
_SCHEMA = """
    player_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, event_count BIGINT, total_rings BIGINT,
    ended_date DATE
"""


def start_player_sessions(
    log: Log,
    table_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains a table of all sessions, including open ones.

    Spark's session windows would either drop late events or re-emit every session with each batch.
    Instead, each batch is merged with its players' stored sessions, and only the ``ended_date``
    partitions that could contain the affected sessions are read and rewritten.
    """
    required_columns = (
        "player_id",
        "timestamp_text",
        "rings_collected",
        "current_score",
    )
    events_df = parse_events(log.stream()).select(*required_columns)
    sessions_table = Table(events_df.sparkSession, table_path).create(
        _SCHEMA, partition_by="ended_date"
    )

    def write_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        progress = sessions_table.resume()
        if progress.holds(marker):
            return
        max_duration = progress.notes.get(_LONGEST_SECONDS_KEY, 0)

        def build_metadata(written_df: DataFrame) -> dict[str, int]:
            duration_seconds = (
                F.unix_seconds("ended_at") - F.unix_seconds("started_at") + 1
            )
            return {
                _LONGEST_SECONDS_KEY: max(
                    max_duration,
                    written_df.agg(F.max(duration_seconds)).first()[0] or 0,
                )
            }

        with cached(
            aggregate_activity_spans(batch_df, gap_seconds).drop("best_score")
        ) as spans_df:
            # A span is shorter than the gap, so any session it can merge with starts at most two gaps after it.
            days = find_days_in_window(
                sessions_table,
                spans_df,
                "started_at",
                gap_seconds,
                2 * gap_seconds + max_duration,
            )
            sessions_table.replace_parts(
                _merge_sessions(sessions_table.read(days), spans_df, gap_seconds),
                days,
                marker,
                build_metadata,
            )

    return start_batches(events_df, write_batch, checkpoint, trigger)


def _merge_sessions(
    stored_df: DataFrame, spans_df: DataFrame, gap_seconds: int
) -> DataFrame:
    intervals_df = spans_df.unionByName(
        stored_df.join(spans_df, "player_id", "left_semi").drop("ended_date")
    )
    merged_df = (
        assign_session_numbers(intervals_df, gap_seconds)
        .groupBy("player_id", "session_no")
        .agg(*session_aggregates())
    )
    merged_df = merged_df.drop("session_no").withColumn(
        "ended_date", clock.utc_date("ended_at")
    )
    return stored_df.join(spans_df, "player_id", "left_anti").unionByName(merged_df)
