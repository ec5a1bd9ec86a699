"""Approximate aggregations that use mergeable, bounded-size sketches to avoid shuffling raw events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.operators.delays import compute_event_delays
from playlake.operators.event_time import filter_timestamped_events

# 2 ** 14 registers give a standard error of 0.8% in 16 KiB.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8_192

_MERGE_GROUPS = 256


def build_daily_player_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of player IDs per day. IDs are hashed because the sketch ignores empty strings."""
    return (
        _group_with_salt(filter_timestamped_events(events), ["event_date"])
        .agg(F.hll_sketch_agg(F.xxhash64("player_id"), _HLL_BITS).alias("players"))
        .groupBy("event_date")
        .agg(F.hll_union_agg("players").alias("players"))
    )


def estimate_rolling_players(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct players per day and over the trailing ``window_days``. A day may have several sketches."""
    is_current_day = F.col("age") == 0
    current_day_sketch = F.when(is_current_day, F.col("players"))
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.bool_or(is_current_day).alias("has_events"),
            F.hll_sketch_estimate(F.hll_union_agg(current_day_sketch)).alias(
                "daily_players"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("weekly_players"),
        )
        .filter("has_events")
        .drop("has_events")
    )


def estimate_score_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of reported scores per zone."""
    scored = events.filter(F.isnotnull("current_score"))
    return _estimate_quantiles(
        scored,
        ["zone_name"],
        "current_score",
        "score_count",
        p50=0.5,
        p90=0.9,
        p99=0.99,
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate device-to-log delay percentiles per partition and day, for choosing a watermark threshold."""
    delays = compute_event_delays(records).withColumn(
        "logged_date", clock.utc_date("logged_at")
    )
    keys = ["log_partition", "logged_date"]
    return _estimate_quantiles(
        delays, keys, "delay_ms", "event_count", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every player with at least ``share`` of all events, and none with less than ``share / 2``.

    A frequent-items sketch with ``n`` counters has a maximum error of 3.5 / n of the event count. The sketch
    is sized to keep this below ``share / 4``, and the threshold is set midway between the two bounds.
    """
    max_items_tracked = F.lit(round(16 / share))
    top_k = F.lit(round(2 / share))
    return (
        _group_with_salt(events, [])
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "player_id", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("events"),
        )
        # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("events").alias("total_events"),
        )
        .select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
            "total_events",
        )
        .toDF("player_id", "estimated_events", "total_events")
        .filter(F.col("estimated_events") >= 0.75 * share * F.col("total_events"))
    )


def _estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str, **ranks: float
) -> DataFrame:
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch"), F.lit([*ranks.values()])
    )
    value_type = df.schema[value_col].dataType
    return (
        _group_with_salt(df, keys)
        .agg(
            F.count("*").alias(count_col),
            F.kll_sketch_agg_bigint(value_col, _KLL_SIZE).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(F.sum(count_col).alias(count_col), estimates.alias("estimates"))
        .withColumns(
            {
                name: F.col("estimates")[index].cast(value_type)
                for index, name in enumerate(ranks)
            }
        )
        .drop("estimates")
    )


def _group_with_salt(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` and a salt derived from the partition ID, so no single task merges all partial sketches."""
    salted = df.withColumn(
        "_merge_group", F.pmod(F.spark_partition_id(), _MERGE_GROUPS)
    )
    return salted.groupBy(*keys, "_merge_group")
