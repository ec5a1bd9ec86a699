"""Player leaderboards. Null scores sort last, and ties are broken by player id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.ordering import with_rank
from playlake.operators.reports import (
    TOP_N,
    TOP_PLAYERS,
    measure_aggregates,
    build_section_table,
)
from playlake.sources.scratch import materialize


def top_players_by_score(events: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top players by sum of reported scores.

    Each reported score is already a running total, so this rewards play time as much as skill.
    """
    return build_section_table(events, TOP_PLAYERS).limit(top_n)


def top_players_by_final_score(events: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top players by maximum reported score."""
    max_scores = events.groupBy("player_id").agg(
        F.max("current_score").alias("final_score")
    )
    return max_scores.orderBy(F.desc_nulls_last("final_score"), "player_id").limit(
        top_n
    )


def zone_leaderboards(events: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The top players by cumulative score in each zone. Each task cuts its share before the shuffle."""
    zone_window = Window.partitionBy("zone_name").orderBy(
        F.desc_nulls_last("total_score"), "player_id"
    )
    return (
        events.groupBy("zone_name", "player_id")
        .agg(*measure_aggregates())
        .withColumn("place", F.row_number().over(zone_window))
        .filter(F.col("place") <= top_n)
        .select("zone_name", "place", "player_id", "total_score", "event_count")
    )


def player_rankings(events: DataFrame) -> DataFrame:
    """Return each player's totals and rank by cumulative score. As in SQL ``RANK``, ties share a rank with gaps."""
    totals = events.groupBy("player_id").agg(
        *measure_aggregates(), F.max("current_score").alias("final_score")
    )
    return with_rank(
        materialize(totals), "total_score", unique="player_id", name="score_rank"
    )
