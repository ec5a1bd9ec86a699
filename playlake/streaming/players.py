"""Streaming jobs that track each player's latest state, and their last score for alerting."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.columns import any_of
from playlake.operators.event_time import filter_timestamped_events
from playlake.operators.parsing import parse_events
from playlake.operators.scores import find_score_jumps
from playlake.schema import LOG_POSITION_COLUMNS
from playlake.session import get_parallelism
from playlake.sources.log import Log
from playlake.sources.scratch import brief_copy
from playlake.sources.table import BatchMarker, Table
from playlake.sources.upserts import (
    BUCKET,
    merge,
    get_or_create_player_table,
    upsert,
    with_bucket,
)
from playlake.streaming.runner import (
    DEFAULT_TRIGGER,
    Trigger,
    append_compacting,
    start_batches,
)

# Sort key for a player's states; the greatest value is the latest state.
_STATE_ORDER = ("last_time", "current_score", "zone_name")
_STATE_SCHEMA = "player_id STRING, last_time TIMESTAMP, current_score INT, zone_name STRING, outcome STRING"

# A backlog is processed in steps of about this many events per task, each with its own batch marker.
_STEP_EVENTS_PER_TASK = 2_000_000
_COMMIT_IDS_PER_BATCH = 2**32

_LAST_OFFSETS = "last_offsets"
_STEP_EVENTS = "step_events"
_SCORE_KEY = ["player_id", "log_partition"]
_LAST_SCORE_SCHEMA = (
    "player_id STRING, log_partition BIGINT, log_offset BIGINT, current_score INT"
)
_ALERT_SCHEMA = "log_partition BIGINT, log_offset BIGINT, player_id STRING, current_score INT, expected_score BIGINT"


def seed_player_state(events: DataFrame, table_path: str) -> Table:
    """Initialize the state table from lake events. Seeding it again is a no-op."""
    table = get_or_create_player_table(events.sparkSession, table_path, _STATE_SCHEMA)
    initial_states = _get_latest_states(events).select(
        "player_id", "state.*", F.lit("unchanged").alias("outcome")
    )
    table.append(with_bucket(initial_states, table), BatchMarker("seed", 0))
    return table


def start_player_state(
    log: Log, table_path: str, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert each player's latest time, score and zone. A late event never overwrites newer state.

    ``outcome`` records whether the stream ``inserted`` the player, ``updated`` the seeded state or left it
    ``unchanged``.
    """
    events = parse_events(log.stream()).select(
        "player_id", "timestamp_text", "current_score", "zone_name"
    )
    table = get_or_create_player_table(events.sparkSession, table_path, _STATE_SCHEMA)

    def write_batch(batch: DataFrame, mark: BatchMarker) -> None:
        merge(
            table,
            with_bucket(_get_latest_states(batch), table),
            _merge_player_states,
            mark,
        )

    return start_batches(events, write_batch, checkpoint, trigger)


def start_score_alerts(
    log: Log,
    table_path: str,
    state_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    *,
    step_events: int | None = None,
) -> StreamingQuery:
    """Append an alert for each event whose score is inconsistent with the previous score and rings collected.

    The table at ``state_path`` holds each player's last score per log partition. That row is unioned into the
    batch ahead of the player's events, so even a batch skewed toward one player is checked in parallel.
    A backlog is processed in consecutive offset ranges of about ``step_events``, so a failure repeats only one.
    The step size is saved on the first run so that a retried batch is split at the same offsets.
    """
    events = (
        parse_events(log.stream(in_order=True), keep=LOG_POSITION_COLUMNS)
        .filter("rings_collected IS NOT NULL AND current_score IS NOT NULL")
        .select("player_id", *LOG_POSITION_COLUMNS, "current_score", "rings_collected")
    )
    alerts_table = Table(events.sparkSession, table_path).create(_ALERT_SCHEMA)
    state_table = get_or_create_player_table(
        events.sparkSession, state_path, _LAST_SCORE_SCHEMA
    )
    if _STEP_EVENTS not in state_table.resume().notes:
        state_table.annotate(
            {
                _STEP_EVENTS: step_events
                or _STEP_EVENTS_PER_TASK * get_parallelism(events.sparkSession)
            }
        )
    step_events = state_table.resume().notes[_STEP_EVENTS]

    def process_step(
        step_df: DataFrame, mark: BatchMarker, offset_ranges: dict[int, range]
    ) -> None:
        progress = state_table.resume()
        if progress.holds(mark):
            return
        last_offsets = _advance_offsets(
            dict(progress.notes.get(_LAST_OFFSETS, [])), offset_ranges
        )
        updates = with_bucket(_get_latest_scores(step_df), state_table)
        existing = (
            state_table.read(state_table.parts_of(updates))
            .join(updates, _SCORE_KEY, "left_semi")
            .drop(BUCKET)
        )
        append_compacting(
            alerts_table,
            find_score_jumps(step_df.unionByName(existing, allowMissingColumns=True)),
            mark,
        )
        # Write the state last so a retried step never reads back its own rows.
        upsert(
            state_table,
            updates,
            mark,
            {_LAST_OFFSETS: sorted(last_offsets.items())},
            keys=_SCORE_KEY,
        )

    def write_batch(batch: DataFrame, mark: BatchMarker) -> None:
        with brief_copy(batch) as materialized_batch:
            offset_aggs = F.min("log_offset"), F.max("log_offset") + 1, F.count("*")
            partition_stats = (
                materialized_batch.groupBy("log_partition").agg(*offset_aggs).collect()
            )
            for step_index, offset_ranges in enumerate(
                _split_offset_ranges(partition_stats, step_events)
            ):
                in_step = any_of(
                    (F.col("log_partition") == partition)
                    & F.col("log_offset").between(offsets[0], offsets[-1])
                    for partition, offsets in offset_ranges.items()
                )
                step_mark = BatchMarker(
                    mark.writer, mark.batch_id * _COMMIT_IDS_PER_BATCH + step_index
                )
                process_step(
                    materialized_batch.filter(in_step), step_mark, offset_ranges
                )

    return start_batches(events, write_batch, checkpoint, trigger)


def _merge_player_states(stored: DataFrame, news: DataFrame) -> DataFrame:
    is_newer = F.isnull("old_state") | (F.col("state") > F.col("old_state"))
    outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise("inserted")
    updated_cols = {
        "state": F.when(is_newer, F.col("state")).otherwise(F.col("old_state")),
        "outcome": F.when(is_newer, outcome).otherwise(F.col("outcome")),
    }
    return (
        stored.select(
            "player_id", BUCKET, F.struct(*_STATE_ORDER).alias("old_state"), "outcome"
        )
        .join(news, ["player_id", BUCKET], "full")
        .withColumns(updated_cols)
        .select("player_id", "state.*", "outcome", BUCKET)
    )


def _get_latest_states(events: DataFrame) -> DataFrame:
    timestamped_events = filter_timestamped_events(events).withColumnRenamed(
        "event_time", "last_time"
    )
    return timestamped_events.groupBy("player_id").agg(
        F.max(F.struct(*_STATE_ORDER)).alias("state")
    )


def _split_offset_ranges(
    partition_stats: list[Row], step_events: int
) -> list[dict[int, range]]:
    """Split each partition's offset range evenly across steps of about ``step_events`` events each."""
    num_steps = math.ceil(sum(count for *_, count in partition_stats) / step_events)
    return [
        {
            partition: offsets
            for partition, low, high, _ in partition_stats
            if (
                offsets := range(
                    low + (high - low) * step // num_steps,
                    low + (high - low) * (step + 1) // num_steps,
                )
            )
        }
        for step in range(num_steps)
    ]


def _advance_offsets(
    last_offsets: dict[int, int], offset_ranges: dict[int, range]
) -> dict[int, int]:
    """Return each partition's last offset after a step. Out-of-order offsets raise to prevent false alerts."""
    for partition, offsets in offset_ranges.items():
        if partition in last_offsets and offsets[0] <= last_offsets[partition]:
            raise ValueError(
                f"offset {offsets[0]} of partition {partition} came after {last_offsets[partition]}"
            )
    return last_offsets | {
        partition: offsets[-1] for partition, offsets in offset_ranges.items()
    }


def _get_latest_scores(events: DataFrame) -> DataFrame:
    return events.groupBy(*_SCORE_KEY).agg(
        F.max("log_offset").alias("log_offset"),
        F.max_by("current_score", "log_offset").alias("current_score"),
    )
