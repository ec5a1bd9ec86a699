"""Data quality checks for the lake: deduplication, column profiling and business rule violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.frames import create_small_dataframe
from playlake.operators.event_time import with_event_time
from playlake.schema import (
    EVENT_TYPES,
    FIELDS,
    LAKE_COLUMNS,
    MAX_RINGS_PER_EVENT,
    Field,
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the distinct events, each with its occurrence count in ``copies``.

    Events have no id, so separate events that match on all eight columns also count as duplicates.
    """
    return events.groupBy(*LAKE_COLUMNS).agg(F.count("*").alias("copies"))


def profile_columns(events: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts per lake column, plus the min and max value (length for strings)."""
    occurrences = F.col("occurrences")
    value_or_length = F.coalesce("number", F.length("text")).cast("bigint")
    value_counts = (
        events.select(F.inline(F.array(*map(_profile_value_struct, FIELDS))))
        .groupBy("column_name", "text", "number")
        .agg(F.count("*").alias("occurrences"))
    )
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    zero_counts = create_small_dataframe(
        events.sparkSession,
        [(name, 0) for name in LAKE_COLUMNS],
        "column_name STRING, occurrences BIGINT",
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(value_or_length.isNull(), occurrences).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(F.col("text") == "", occurrences).otherwise(0)).alias(
                "empty_count"
            ),
            F.count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("lowest"),
            F.max(value_or_length).alias("highest"),
        )
    )


def find_rule_violations(events: DataFrame) -> DataFrame:
    """Return the players who violate rules that no schema enforces.

    Violations are out-of-range ring counts, unknown event types, unparseable timestamps and multiple characters.
    """
    return (
        with_event_time(events)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(~F.col("rings_collected").between(0, MAX_RINGS_PER_EVENT)).alias(
                "bad_rings"
            ),
            F.count_if(~F.col("event_type").isin(*EVENT_TYPES)).alias("bad_types"),
            F.count_if(F.isnull("event_time")).alias("bad_times"),
            F.count_distinct("character_name").alias("character_count"),
        )
        .filter(
            "bad_rings > 0 OR bad_types > 0 OR bad_times > 0 OR character_count > 1"
        )
    )


def _profile_value_struct(field: Field) -> Column:
    value, null = F.col(field.column), F.lit(None)
    text, number = (null, value) if field.is_counter else (value, null)
    return F.struct(
        F.lit(field.column).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("bigint").alias("number"),
    )
