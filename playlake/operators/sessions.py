"""Group each player's events into play sessions and game runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.ordering import (
    COPIES,
    OrderedFrame,
    highest,
    last_non_null,
    total,
)
from playlake.operators.event_time import filter_timestamped_events
from playlake.schema import BOSS_BATTLE, GAME_OVER, GAME_START, LAKE_COLUMNS
from playlake.sources.scratch import materialize

# Maximum inactivity gap within a session (inclusive).
SESSION_GAP_SECONDS = 30 * clock.MINUTE


def aggregate_activity_spans(
    events: DataFrame, gap_seconds: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate events into one span per player, ``extra_keys`` and time bucket.

    Buckets are ``gap_seconds`` long, so a span never crosses a session boundary.
    """
    return (
        filter_timestamped_events(events)
        .groupBy(
            "player_id",
            *extra_keys,
            clock.period_start("event_time", gap_seconds).alias("period"),
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.sum("rings_collected").alias("total_rings"),
            F.max("current_score").alias("best_score"),
        )
        .drop("period")
    )


def assign_session_numbers(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign a per-player ``session_no`` to each materialized span. Spans may overlap."""
    is_same_session = F.col("started_at") <= clock.add_seconds(
        "active_until", gap_seconds
    )
    tie_breakers = spans.drop("player_id", "started_at").columns
    return (
        OrderedFrame.by(spans, ["player_id"], ["started_at", *tie_breakers])
        .before(active_until=highest(F.col("ended_at")))
        .through(session_no=total(F.when(is_same_session, 0).otherwise(1)))
        .unfolded()
        .select(*spans.columns, "session_no")
    )


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge spans into a session."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        F.sum("total_rings").alias("total_rings"),
    ]


def sessionize_events(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per player session, splitting on inactivity gaps longer than ``gap_seconds``."""
    spans = materialize(aggregate_activity_spans(events, gap_seconds, ["zone_name"]))
    keys = ("player_id", "session_no")
    return (
        assign_session_numbers(spans, gap_seconds)
        .groupBy(*keys)
        .agg(
            *session_aggregates(),
            F.count_distinct("zone_name").alias("zone_count"),
            F.max("best_score").alias("best_score"),
        )
        .select(
            *keys,
            "started_at",
            "ended_at",
            "event_count",
            "zone_count",
            "total_rings",
            "best_score",
        )
    )


def build_game_runs(events: DataFrame) -> DataFrame:
    """Return one row per game, from its start event to its game-over event (or last event, if abandoned).

    Events are deduplicated, and those outside a game are excluded.
    """
    sort_cols = ["event_time", "current_score", "event_type", "rings_collected"]
    deduped = materialize(
        filter_timestamped_events(events.select(*LAKE_COLUMNS).distinct()).select(
            "player_id", *sort_cols
        )
    )
    event_type = F.col("event_type")
    copy_no = F.col("copy_no")
    is_game_start = event_type == GAME_START
    is_game_over = event_type == GAME_OVER
    # Distinct events can be identical after projection. Each such start opens a game,
    # but only the first such game-over closes one.
    is_in_game = is_game_start | (
        F.col("game_is_open") & (~is_game_over | (copy_no == 1))
    )
    run_no = F.col("earlier_starts") + F.when(is_game_start, copy_no).otherwise(0)
    return (
        OrderedFrame.by(deduped, ["player_id"], sort_cols)
        .before(
            earlier_starts=total(F.when(is_game_start, F.col(COPIES))),
            game_is_open=last_non_null(
                F.when(is_game_start | is_game_over, is_game_start)
            ),
        )
        .unfolded()
        .filter(is_in_game)
        .groupBy("player_id", run_no.alias("run_no"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.bool_or(is_game_over).alias("finished"),
            F.count("*").alias("event_count"),
            F.count_if(event_type == BOSS_BATTLE).alias("boss_battles"),
            F.sum("rings_collected").alias("total_rings"),
        )
    )
