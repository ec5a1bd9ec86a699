"""Measure device-to-log event latency and the delay between events and their duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.operators.event_time import with_event_time
from playlake.operators.parsing import parse_events
from playlake.operators.sessions import SESSION_GAP_SECONDS
from playlake.schema import LAKE_COLUMNS

# Maximum allowed difference between event time and log time.
TOLERANCE_SECONDS = 10 * clock.MINUTE

# Delays that differ by no more than this are attributed to the same clock offset.
_MAX_DELAY_SPREAD_MS = 60_000

# Candidate deduplication windows evaluated by ``summarize_duplicate_delays``.
DEDUP_WINDOWS_SECONDS = (
    1,
    10,
    clock.MINUTE,
    10 * clock.MINUTE,
    clock.HOUR,
    clock.DAY,
    7 * clock.DAY,
)


def with_delay(events_df: DataFrame) -> DataFrame:
    """Add ``delay_ms``, the time from the device timestamp to ``logged_at``; null without a parseable timestamp."""
    delay = clock.millis_between("event_time", "logged_at")
    return with_event_time(events_df).select(
        *events_df.columns, delay.alias("delay_ms")
    )


def with_timeliness(
    events_df: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Add ``delay_ms`` and a ``reason`` for events that are not on time: ``no_time``, ``late`` or ``future``."""
    delay = F.col("delay_ms")
    limit_ms = tolerance_seconds * 1_000
    reason = (
        F.when(delay.isNull(), "no_time")
        .when(delay > limit_ms, "late")
        .when(delay < -limit_ms, "future")
    )
    return with_delay(events_df).withColumn("reason", reason)


def compute_event_delays(records_df: DataFrame) -> DataFrame:
    """Return logged events that have a parseable timestamp, with their partition, ``logged_at`` and ``delay_ms``."""
    events_df = parse_events(records_df, keep=["log_partition", "logged_at"])
    return with_delay(events_df).filter(F.isnotnull("delay_ms"))


def detect_clock_skew(
    records_df: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find players whose event delays all exceed the tolerance in the same direction.

    Network latency cannot be negative, so early events prove the clock is ``ahead``. A single late upload,
    however, looks like a clock that is ``behind``. That finding requires the same minimum delay to recur in
    records logged more than a session gap apart; otherwise it is ``undecided``.
    """
    limit_ms = tolerance_seconds * 1_000
    min_delay = F.col("least_delay_ms")
    min_delay_at = F.when(
        min_delay
        <= F.min(min_delay).over(Window.partitionBy("player_id"))
        + _MAX_DELAY_SPREAD_MS,
        F.col("minute"),
    )
    is_recurring = F.max("steady_at") > clock.add_seconds(
        F.min("steady_at"), SESSION_GAP_SECONDS
    )
    late_finding = F.when(is_recurring, "behind").otherwise("undecided")
    return (
        compute_event_delays(records_df)
        .groupBy(
            "player_id", clock.period_start("logged_at", clock.MINUTE).alias("minute")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.min("delay_ms").alias("least_delay_ms"),
            F.max("delay_ms").alias("greatest_delay_ms"),
        )
        .withColumn("steady_at", min_delay_at)
        .groupBy("player_id")
        .agg(
            F.when(F.min(min_delay) > limit_ms, late_finding)
            .when(F.max("greatest_delay_ms") < -limit_ms, "ahead")
            .alias("finding"),
            F.sum("event_count").alias("event_count"),
            F.min(min_delay).alias("least_delay_ms"),
            F.max("greatest_delay_ms").alias("greatest_delay_ms"),
        )
        .filter(F.isnotnull("finding"))
    )


def summarize_duplicate_delays(records_df: DataFrame) -> DataFrame:
    """Count duplicated events, bucketed by the time between their first and last occurrence in the log.

    ``within_seconds`` is the smallest of ``DEDUP_WINDOWS_SECONDS`` that covers that interval, or null if none does.
    It indicates how long streaming deduplication needs to retain state.
    """
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    dedup_window = F.coalesce(
        *(
            F.when(last_at <= clock.add_seconds(first_at, span), span)
            for span in DEDUP_WINDOWS_SECONDS
        )
    )
    return (
        parse_events(records_df, keep=["logged_at"])
        .groupBy(*LAKE_COLUMNS)
        .agg(
            (F.count("*") - 1).alias("extra_copies"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
        .filter("extra_copies > 0")
        .groupBy(dedup_window.alias("within_seconds"))
        .agg(
            F.count("*").alias("event_count"),
            F.sum("extra_copies").alias("extra_copies"),
        )
    )
