"""Player engagement metrics: daily active players, retention and funnel, by UTC event date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.operators.event_time import filter_timestamped_events
from playlake.schema import BOSS_BATTLE, GAME_OVER, GAME_START, RING_COLLECTION

# Funnel stages in order, each mapped to the event type that completes it.
FUNNEL_STAGES = {
    "started": GAME_START,
    "collected": RING_COLLECTION,
    "battled": BOSS_BATTLE,
    "finished": GAME_OVER,
}

# Bounds array sizes even for hot keys: 288 periods per day, each with at most 300,000 distinct event times.
_FUNNEL_PERIOD_SECONDS = 5 * clock.MINUTE


def aggregate_player_days(events: DataFrame) -> DataFrame:
    """Return one row per player and day with its ``event_count``."""
    return (
        filter_timestamped_events(events)
        .groupBy("player_id", "event_date")
        .agg(F.count("*").alias("event_count"))
    )


def daily_active_players(events: DataFrame) -> DataFrame:
    """Count events, active players and new players per day."""
    return (
        _with_first_date(aggregate_player_days(events))
        .groupBy("event_date")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count("*").alias("active_players"),
            F.count_if(F.col("event_date") == F.col("first_date")).alias("new_players"),
        )
    )


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute the retention rate of each daily cohort of new players by day offset."""
    # Every cohort member is active on day 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_players").over(Window.partitionBy("cohort_date"))
    return (
        _with_first_date(aggregate_player_days(events))
        .groupBy(
            F.col("first_date").alias("cohort_date"),
            F.date_diff("event_date", "first_date").alias("day_offset"),
        )
        .agg(F.count("*").alias("active_players"))
        .select(
            "cohort_date",
            "day_offset",
            cohort_size.alias("cohort_size"),
            "active_players",
        )
        .withColumn("retention", F.col("active_players") / F.col("cohort_size"))
    )


def gameplay_funnel(events: DataFrame) -> DataFrame:
    """Count the players who complete each funnel stage per day, requiring strictly increasing event times.

    Each short period of a player's day is reduced to a transition table from starting stage to ending stage.
    Folding the periods in order gives the final stage, so no task has to hold a full day of events.
    """
    periods = F.sort_array(F.collect_list(F.struct("period", "leads_to")))
    final_stage = F.aggregate(
        periods, F.lit(0), lambda stage, period: period["leads_to"][stage]
    )
    return (
        _aggregate_funnel_periods(events)
        .groupBy("player_id", clock.utc_date("period").alias("event_date"))
        .agg(final_stage.alias("stage"))
        .groupBy("event_date")
        .agg(
            *(
                F.count_if(F.col("stage") > index).alias(name)
                for index, name in enumerate(FUNNEL_STAGES)
            )
        )
        .filter("started > 0")
    )


def _aggregate_funnel_periods(events: DataFrame) -> DataFrame:
    """Build the stage transition table for each player and period.

    ``leads_to[n]`` is the number of stages completed by the end of the period, given ``n`` at its start.
    """

    def first_time_after(stage: str, previous_time: Column) -> Column:
        # Bind the previous time to a lambda variable so it is evaluated once, not once per element.
        return F.transform(
            F.array(previous_time),
            lambda bound: F.array_min(F.filter(stage, lambda ts: ts > bound)),
        )[0]

    def build_transition(start_stage: int) -> Column:
        stage_times = []
        for stage in list(FUNNEL_STAGES)[start_stage:]:
            stage_times.append(
                first_time_after(stage, stage_times[-1])
                if stage_times
                else F.array_min(stage)
            )
        return sum(
            (ts.isNotNull().cast("int") for ts in stage_times), F.lit(start_stage)
        )

    stage_time_aggs = [
        F.collect_set(
            F.when(F.col("event_type") == event_type, F.col("event_time"))
        ).alias(stage)
        for stage, event_type in FUNNEL_STAGES.items()
    ]
    return (
        filter_timestamped_events(events)
        .groupBy(
            "player_id",
            clock.period_start("event_time", _FUNNEL_PERIOD_SECONDS).alias("period"),
        )
        .agg(*stage_time_aggs)
        .withColumn(
            "leads_to", F.array(*map(build_transition, range(len(FUNNEL_STAGES) + 1)))
        )
    )


def _with_first_date(player_days: DataFrame) -> DataFrame:
    """Add each player's first active date. With one row per player and day, window partitions stay small."""
    return player_days.withColumn(
        "first_date", F.min("event_date").over(Window.partitionBy("player_id"))
    )
