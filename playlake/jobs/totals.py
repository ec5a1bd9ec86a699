"""Leaderboard totals, initialized from the lake and updated incrementally from the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.parsing import parse_events
from playlake.operators.reports import measure_aggregates
from playlake.schema import LOG_POSITION_COLUMNS
from playlake.sources.log import Log, Offsets
from playlake.sources.scratch import brief_copy
from playlake.sources.table import Table
from playlake.sources.upserts import BUCKET, get_or_create_player_table, with_bucket

_NEXT_OFFSETS = "next_offsets"
_SUM_COLUMNS = ("event_count", "new_events", "total_rings", "total_score")
_SCHEMA = ", ".join(["player_id STRING", *(f"{name} BIGINT" for name in _SUM_COLUMNS)])


def initialize_totals(
    events: DataFrame, end_offsets: Offsets, table_path: str
) -> Table:
    """Initialize the totals table from lake ``events``, which cover the log up to ``end_offsets`` (exclusive).

    An already initialized table is left unchanged.
    """
    table = get_or_create_player_table(events.sparkSession, table_path, _SCHEMA)
    if _NEXT_OFFSETS not in table.resume().notes:
        totals = events.groupBy("player_id").agg(
            *measure_aggregates(), F.lit(0).cast("bigint").alias("new_events")
        )
        table.append(
            with_bucket(totals, table),
            notes={_NEXT_OFFSETS: sorted(end_offsets.items())},
        )
    return table


def refresh_totals(log: Log, table: Table) -> None:
    """Merge in the events logged since the last refresh. ``new_events`` is the running count read from the log.

    Only buckets with new events are rewritten. Offsets are committed in the same write, so reruns and
    crashes never double-count an event.
    """
    start_offsets = dict(table.resume().notes[_NEXT_OFFSETS])
    partition_totals = (
        parse_events(log.read(start_offsets), keep=LOG_POSITION_COLUMNS)
        .groupBy("player_id", "log_partition")
        .agg(
            *measure_aggregates(),
            F.count("*").alias("new_events"),
            F.max("log_offset").alias("last_offset"),
        )
    )
    with brief_copy(with_bucket(partition_totals, table)) as updates:
        if end_offsets := dict(
            updates.groupBy("log_partition").agg(F.max("last_offset") + 1).collect()
        ):
            existing = table.read(table.parts_of(updates))
            totals = (
                existing.unionByName(updates.select(*existing.columns))
                .groupBy("player_id", BUCKET)
                .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
            )
            table.replace_parts(
                totals,
                notes={_NEXT_OFFSETS: sorted((start_offsets | end_offsets).items())},
            )
