"""Event time parsing. The lake stores the device timestamp as an unvalidated string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.frames import with_columns_evaluated_once


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC date ``event_date``; both are null if the timestamp cannot be parsed."""
    parsed = with_columns_evaluated_once(
        events, {"event_time": clock.parse_timestamp(F.col("timestamp_text"))}
    )
    return parsed.withColumn("event_date", clock.utc_date("event_time"))


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return the events with a parseable timestamp, adding ``event_time`` and ``event_date``."""
    return with_event_time(events).filter(F.isnotnull("event_time"))
