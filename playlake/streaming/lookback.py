"""Finds the existing rows that a micro-batch can affect.

Some live tables must accept arbitrarily late events but are too large to keep in Spark's state store
indefinitely. The table itself serves as the state: each batch reads back only the days and hours it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.sources.table import Table


def find_days_in_window(
    table: Table, batch: DataFrame, timestamp_col: str, before: int, after: int
) -> list[str]:
    """Return the date partitions overlapping ``[t - before, t + after]`` (seconds) for any batch timestamp ``t``."""
    if table.is_new():
        return []
    days = _expand_to_window_periods(batch, timestamp_col, before, after, clock.DAY)
    return table.parts_of(
        days.select(clock.utc_date("period").alias(table.layout.partition_by))
    )


def read_rows_in_window(
    table: Table, batch: DataFrame, timestamp_col: str, before: int, after: int
) -> DataFrame:
    """Read the table rows whose hour overlaps the window around any timestamp in ``batch``."""
    existing = table.read(
        find_days_in_window(table, batch, timestamp_col, before, after)
    )
    return filter_to_window_hours(existing, batch, timestamp_col, before, after)


def filter_to_window_hours(
    existing: DataFrame,
    batch: DataFrame,
    timestamp_col: str,
    before: int,
    after: int,
    *,
    exempt: Column | None = None
) -> DataFrame:
    """Keep ``existing`` rows that match ``exempt`` or whose hour overlaps the window around any batch timestamp."""
    hours = _expand_to_window_periods(batch, timestamp_col, before, after, clock.HOUR)
    same_hour = clock.period_start(timestamp_col, clock.HOUR) == F.col("period")
    if exempt is None:
        return existing.join(hours, same_hour, "left_semi")
    return (
        existing.join(hours, same_hour, "left")
        .filter(F.isnotnull("period") | exempt)
        .drop("period")
    )


def _expand_to_window_periods(
    batch: DataFrame, timestamp_col: str, before: int, after: int, period_seconds: int
) -> DataFrame:
    first, last = (
        F.floor((F.unix_seconds(timestamp_col) + offset) / period_seconds)
        for offset in (-before, after)
    )
    period_indexes = batch.select(
        F.explode(F.sequence(first, last)).alias("number")
    ).distinct()
    return period_indexes.select(
        F.timestamp_seconds(F.col("number") * period_seconds).alias("period")
    )
