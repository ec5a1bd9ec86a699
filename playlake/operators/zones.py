"""Analyze player transitions between zones. Events without a timestamp or a zone are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.ordering import COPIES, OrderedFrame, last_non_null, total
from playlake.operators.timelines import build_player_timelines
from playlake.sources.scratch import materialize


def compute_zone_transitions(events: DataFrame) -> DataFrame:
    """Compute each player's zone transition count and transition rate over consecutive event pairs."""
    return (
        _with_previous_zone(events)
        .rows.groupBy("player_id")
        .agg(
            F.sum(COPIES).alias("event_count"),
            F.count_if(_is_zone_change()).alias("transition_count"),
        )
        .withColumn(
            "transition_rate",
            F.try_divide("transition_count", F.col("event_count") - 1),
        )
    )


def find_zone_entries(events: DataFrame) -> DataFrame:
    """Return one row per zone entry. ``from_zone`` is null for a player's first entry."""
    return (
        _with_previous_zone(events)
        .rows.filter(_is_zone_entry())
        .select(
            "player_id",
            F.col("previous_zone").alias("from_zone"),
            F.col("zone_name").alias("to_zone"),
        )
    )


def build_transition_matrix(events: DataFrame) -> DataFrame:
    """Compute the transition count, distinct player count and share of outgoing transitions per zone pair."""
    pair_counts = materialize(
        find_zone_entries(events)
        .filter(F.isnotnull("from_zone"))
        .groupBy("from_zone", "to_zone")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("player_id").alias("player_count"),
        )
    )
    outgoing_totals = pair_counts.groupBy("from_zone").agg(
        F.sum("move_count").alias("moves_out")
    )
    share = F.col("move_count") / F.col("moves_out")
    return pair_counts.join(outgoing_totals, "from_zone").select(
        *pair_counts.columns, share.alias("move_share")
    )


def build_zone_stays(events: DataFrame) -> DataFrame:
    """Return one row per player and contiguous zone stay. A stay remains open until the next one begins."""
    timelines = _with_previous_zone(events, ["rings_collected"]).through(
        stay=total(_is_zone_entry().cast("bigint"))
    )
    is_in_stay = F.col("is_own")
    stay_no = F.col("stay")
    copies = F.col(COPIES)
    # Replicate each transition row into the stay it closes to avoid a self-join on stays.
    in_stay_flags = F.when(_is_zone_change(), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    return (
        timelines.rows.withColumn("is_own", F.explode(in_stay_flags))
        .groupBy(
            "player_id",
            F.when(is_in_stay, stay_no).otherwise(stay_no - 1).alias("stay_no"),
            F.when(is_in_stay, F.col("zone_name"))
            .otherwise(F.col("previous_zone"))
            .alias("zone_name"),
        )
        .agg(
            F.min("event_time").alias("entered_at"),
            F.min(F.when(~is_in_stay, F.col("event_time"))).alias("left_at"),
            F.sum(F.when(is_in_stay, copies)).alias("event_count"),
            F.sum(F.when(is_in_stay, copies * F.col("rings_collected"))).alias(
                "total_rings"
            ),
        )
    )


def _with_previous_zone(
    events: DataFrame, extra_cols: Sequence[str] = ()
) -> OrderedFrame:
    timelines = build_player_timelines(
        events.filter(F.isnotnull("zone_name")), ["zone_name", *extra_cols]
    )
    return timelines.before(previous_zone=last_non_null(F.col("zone_name")))


def _is_zone_change() -> Column:
    return F.col("previous_zone") != F.col("zone_name")


def _is_zone_entry() -> Column:
    """Check whether an event is a zone transition or the player's first event."""
    return ~F.col("previous_zone").eqNullSafe(F.col("zone_name"))
