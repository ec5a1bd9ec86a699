"""Recompute scores from collected rings and validate reported scores against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.ordering import COPIES, OrderedFrame, last_non_null, total
from playlake.operators.timelines import build_player_timelines
from playlake.schema import POINTS_PER_RING, LOG_POSITION_COLUMNS


def points() -> Column:
    """Return the points earned by an event as a bigint, or null if ``rings_collected`` is null."""
    return F.col("rings_collected").cast("bigint") * POINTS_PER_RING


def compute_running_scores(events: DataFrame) -> DataFrame:
    """Return each timestamped event with the player's cumulative score, computed from collected rings."""
    event_points = F.zeroifnull(points())
    timelines = build_player_timelines(events, ["rings_collected"]).before(
        earlier=total(event_points * F.col(COPIES))
    )
    return timelines.unfolded().select(
        "player_id",
        "event_time",
        "rings_collected",
        "current_score",
        (F.col("earlier") + event_points * F.col("copy_no")).alias("running_score"),
    )


def find_score_mismatches(events: DataFrame) -> DataFrame:
    """Find players whose reported and running scores ever differ, indicating lost events, duplicates or cheating."""
    score_diff = F.abs(F.col("current_score") - F.col("running_score"))
    return (
        compute_running_scores(events)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(score_diff > 0).alias("mismatch_count"),
            F.min(F.when(score_diff > 0, F.col("event_time"))).alias(
                "first_mismatch_time"
            ),
            F.max(score_diff).alias("largest_difference"),
        )
        .filter("mismatch_count > 0")
    )


def find_score_jumps(events: DataFrame) -> DataFrame:
    """Find log events whose score is inconsistent with the player's previous score in the same partition.

    ``events`` must have a log position and a score. An event with null ``rings_collected`` is never
    flagged, but still provides the previous score for the next event.
    """
    ordered_events = OrderedFrame.by(
        events, ["player_id", "log_partition"], ["log_offset"]
    )
    expected_score = F.col("previous_score") + points()
    return (
        ordered_events.before(previous_score=last_non_null(F.col("current_score")))
        .rows.select(
            *LOG_POSITION_COLUMNS,
            "player_id",
            "current_score",
            expected_score.alias("expected_score")
        )
        .filter("current_score != expected_score")
    )
