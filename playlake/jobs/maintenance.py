"""Jobs that create writable, deduplicated or date-partitioned copies of the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.event_time import with_event_time
from playlake.operators.quality import deduplicate_events
from playlake.schema import LAKE_COLUMNS
from playlake.sources.lake import EVENT_DATE, get_or_create_lake_table
from playlake.sources.scratch import brief_copy
from playlake.sources.table import (
    BatchMarker,
    Table,
    get_or_create_table,
    write_new_table,
)


def bootstrap_lake(events: DataFrame, lake_path: str, by_day: bool = False) -> Table:
    """Initialize a writable lake from another lake's events. This operation is idempotent."""
    lake = get_or_create_lake_table(events.sparkSession, lake_path, by_day)
    lake.append(align_to_lake_schema(lake, events), BatchMarker("adoption", 0))
    return lake


def align_to_lake_schema(lake: Table, events: DataFrame) -> DataFrame:
    """Add or drop ``event_time`` and ``event_date`` to match the lake's schema."""
    unused_columns = [
        name
        for name in ("event_time", EVENT_DATE)
        if name not in lake.layout.schema.names
    ]
    return (events if len(unused_columns) == 2 else with_event_time(events)).drop(
        *unused_columns
    )


def deduplicate(events: DataFrame, table_path: str) -> Table:
    """Write the deduplicated events and their occurrence counts to a new table."""
    return write_new_table(deduplicate_events(events), table_path)


def publish_by_day(events: DataFrame, table_path: str) -> Table:
    """Publish events with parsed timestamps as Parquet partitioned by UTC date, including a null partition.

    Subsequent runs overwrite only the partitions whose rows have changed.
    """
    source_df = with_event_time(events.select(*LAKE_COLUMNS))
    table = get_or_create_table(source_df, table_path, partition_by=EVENT_DATE)
    if not table.resume().writes:
        table.replace(source_df)
        return table
    with brief_copy(_find_mismatched_dates(source_df, table.read())) as stale_dates:
        if stale := table.parts_of(stale_dates):
            is_stale = F.col(EVENT_DATE).eqNullSafe(F.col("stale_date"))
            table.replace_parts(
                source_df.join(stale_dates.toDF("stale_date"), is_stale, "left_semi"),
                emptied=stale,
            )
    return table


def _find_mismatched_dates(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the dates whose row count or sum of row hashes differs. Both checks are order-independent."""
    signed_df = source_df.withColumn("sign", F.lit(1)).unionByName(
        target_df.withColumn("sign", F.lit(-1))
    )
    row_hash = F.xxhash64(F.to_json(F.struct(*LAKE_COLUMNS))).cast("decimal(20, 0)")
    return (
        signed_df.groupBy(EVENT_DATE)
        .agg(
            F.sum("sign").alias("count_gap"),
            F.sum(F.col("sign") * row_hash).alias("hash_gap"),
        )
        .filter("count_gap != 0 OR hash_gap != 0")
        .select(EVENT_DATE)
    )
