"""Replays the log to rebuild a table or backfill missing events, without modifying any checkpoint."""

from pyspark.sql import DataFrame

from playlake.jobs.maintenance import align_to_lake_schema
from playlake.operators.parsing import parse_events, parse_wide_events
from playlake.operators.reconciliation import reconcile_log_with_lake
from playlake.schema import LAKE_COLUMNS, LOG_POSITION_COLUMNS
from playlake.sources.log import Log, Offsets
from playlake.sources.table import Table, write_new_table


def replay_range(
    log: Log, start: Offsets | None, end: Offsets | None, table_path: str
) -> Table:
    """Replay the records from ``start`` up to ``end`` into a new table, parsing them as the streaming job does."""
    return write_new_table(
        parse_events(log.read(start, end), keep=LOG_POSITION_COLUMNS), table_path
    )


def replay_with_wider_schema(log: Log, table_path: str) -> Table:
    """Replay the entire log into a new table that preserves large counters and unknown fields."""
    return write_new_table(
        parse_wide_events(log.read(), keep=LOG_POSITION_COLUMNS), table_path
    )


def backfill(records: DataFrame, lake: Table) -> None:
    """Insert one copy of each event in the log ``records`` that is missing from the lake. Reruns add nothing.

    Pass only records the streaming job has already consumed, or it will later insert duplicates.
    """
    state = lake.resume()
    missing = reconcile_log_with_lake(records, lake.read()).filter("lake_count = 0")
    lake.append(
        align_to_lake_schema(lake, missing.select(*LAKE_COLUMNS)), based_on=state
    )
