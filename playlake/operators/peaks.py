"""Peak concurrency and per-player peak activity over a trailing one-minute event-time window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.columns import earliest_at_max
from playlake.functions.slicing import find_slice_boundaries
from playlake.operators.event_time import filter_timestamped_events
from playlake.session import get_shuffle_partitions

_MINUTE_MS = clock.MINUTE * 1_000
_HOUR_MS = clock.HOUR * 1_000
_PLAYER_HOUR_KEY = ("player_id", "hour_no")


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each UTC day's peak count of players active in the trailing minute, and when it first occurs.

    Within a minute bucket, a player is online until their last event from the previous minute expires, and
    again from their first event onward. Each bucket is thus swept independently, over at most 60,000 timestamps.
    """
    first_ms = F.col("first_ms")
    expiry_ms = F.col("expiry_ms")

    def build_delta(ms: Column, delta: int, is_event: bool = False) -> Column:
        return F.struct(
            ms.alias("ms"),
            F.lit(delta).alias("change"),
            F.lit(is_event).alias("is_event"),
        )

    deltas = F.array(
        build_delta(F.when(expiry_ms.isNotNull(), F.col("minute_ms")), +1),
        build_delta(F.when(expiry_ms.isNotNull(), F.least(expiry_ms, first_ms)), -1),
        build_delta(first_ms, +1, is_event=True),
    )
    return (
        _aggregate_player_minutes(events)
        .select("minute_ms", F.inline(deltas))
        .filter(F.isnotnull("ms"))
        .groupBy("minute_ms", "ms")
        .agg(F.sum("change").alias("change"), F.bool_or("is_event").alias("is_event"))
        .withColumn(
            "players",
            F.sum("change").over(Window.partitionBy("minute_ms").orderBy("ms")),
        )
        .filter("is_event")
        .groupBy(clock.utc_date(F.timestamp_millis("ms")).alias("event_date"))
        .agg(
            F.max("players").alias("peak_players"),
            F.timestamp_millis(earliest_at_max("ms", "players")).alias("peak_time"),
        )
    )


def compute_player_peak_activity(events: DataFrame) -> DataFrame:
    """Compute each player's peak event and ring counts in a trailing minute, to detect implausibly fast clients.

    The window is partitioned by player and hour, with the last minute of each hour replicated into the next.
    Hot keys are pre-aggregated per millisecond, which caps a window partition at 3.7 million rows; all
    other rows are shuffled only once. Each trailing sum is the difference of two running sums, which takes
    linear time, unlike a sliding frame.

    ``events`` is scanned more than once to detect hot keys, so materialize it first if it is expensive.
    """
    hour_window = Window.partitionBy(*_PLAYER_HOUR_KEY).orderBy("ms")

    def trailing_sum(name: str) -> Column:
        running_sum = F.sum(name).over(
            hour_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        expired_sum = F.sum(name).over(
            hour_window.rangeBetween(Window.unboundedPreceding, -_MINUTE_MS)
        )
        return running_sum - F.zeroifnull(expired_sum)

    activity = _expand_to_player_hours(events)
    if slice_boundaries := find_slice_boundaries(
        events, _PLAYER_HOUR_KEY, ["ms"], _expand_to_player_hours
    ):
        activity = _preaggregate_hot_keys(activity, slice_boundaries.is_hot)
    return (
        # Set the partition count: these rows compress so well that Spark would give each task too many to sort.
        activity.repartition(
            get_shuffle_partitions(events.sparkSession), *_PLAYER_HOUR_KEY
        )
        .withColumns(
            {
                "minute_events": trailing_sum("events"),
                "minute_rings": trailing_sum("rings"),
            }
        )
        .filter(F.col("hour_no") == _to_epoch_hour(F.col("ms")))
        .groupBy("player_id")
        .agg(
            F.max("minute_events").alias("peak_events"),
            F.timestamp_millis(earliest_at_max("ms", "minute_events")).alias(
                "peak_time"
            ),
            F.max("minute_rings").alias("peak_rings"),
        )
    )


def _to_epoch_hour(ms: Column) -> Column:
    return F.floor(ms / _HOUR_MS)


def _expand_to_player_hours(events: DataFrame) -> DataFrame:
    """Explode each timestamped event into one row per hour whose trailing-minute windows can include it."""
    ms = F.unix_millis("event_time")
    return filter_timestamped_events(events).select(
        "player_id",
        F.explode(
            F.sequence(_to_epoch_hour(ms), _to_epoch_hour(ms + _MINUTE_MS))
        ).alias("hour_no"),
        ms.alias("ms"),
        F.lit(1).alias("events"),
        F.zeroifnull("rings_collected").alias("rings"),
    )


def _preaggregate_hot_keys(activity: DataFrame, is_hot: Column) -> DataFrame:
    """Aggregate the hot keys in the output of ``_expand_to_player_hours`` to one row per millisecond."""
    sum_aggs = [F.sum(name).alias(name) for name in ("events", "rings")]
    return activity.filter(~is_hot).unionByName(
        activity.filter(is_hot).groupBy(*_PLAYER_HOUR_KEY, "ms").agg(*sum_aggs)
    )


def _aggregate_player_minutes(events: DataFrame) -> DataFrame:
    """Return, per player and minute, the first event time and the expiry time of the previous minute's events."""
    ms = F.unix_millis("event_time")
    minute_start = ms - F.pmod(ms, _MINUTE_MS)
    null = F.lit(None)
    minute_rows = F.stack(
        F.lit(2),
        minute_start,
        ms,
        null,
        minute_start + _MINUTE_MS,
        null,
        ms + _MINUTE_MS,
    )
    return (
        filter_timestamped_events(events)
        .select("player_id", minute_rows.alias("minute_ms", "seen_ms", "expiry_ms"))
        .groupBy("player_id", "minute_ms")
        .agg(F.min("seen_ms").alias("first_ms"), F.max("expiry_ms").alias("expiry_ms"))
    )
