"""Scheduled reporting jobs. They never write to the lake, so retries are always safe."""

import json
import sys
from collections.abc import Collection
from datetime import date
from typing import TextIO

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playlake.operators import reports, sketches
from playlake.operators.event_time import with_event_time
from playlake.sources.lake import EVENT_DATE, read_lake
from playlake.sources.table import Table, get_or_create_table


def run_report(
    spark: SparkSession,
    lake_path: str,
    table_format: str = "parquet",
    out: TextIO | None = None,
) -> DataFrame:
    """Print and return the standard report for the entire lake."""
    report = reports.build_standard_report(read_lake(spark, lake_path, table_format))
    print_report(report, out or sys.stdout)
    return report


def print_report(report: DataFrame, out: TextIO) -> None:
    """Print the total and a titled table per section, without truncating rows or names.

    Rows are fetched one partition at a time, so the full report does not have to fit in driver memory.
    """
    section_names = F.lit([section.name for section in reports.SECTIONS])
    sorted_report = report.orderBy(
        F.array_position(section_names, F.col("report_section")), "place"
    )
    rows = sorted_report.toLocalIterator(prefetchPartitions=True)
    print(f"{reports.TOTAL.title}: {next(rows).amount:,}", file=out)
    row = next(rows, None)
    for section in reports.SECTIONS[1:]:
        print(
            f"\n{section.title}\n{'place':>6}  {section.measure:>20}  {section.group}",
            file=out,
        )
        while row and row.report_section == section.name:
            print(_format_line(row), file=out)
            row = next(rows, None)


def store_daily_reports(
    events: DataFrame, reports_path: str, day: date | None = None
) -> Table:
    """Overwrite the table with the standard report for each UTC event date, or recompute only ``day``.

    Events without a valid timestamp are grouped under a null date. If ``events`` comes from a table
    partitioned by ``event_date``, recomputing a day scans only that partition.
    """
    if day:
        return restate_days(
            filter_events_by_date(events, day), reports_path, [f"{EVENT_DATE}={day}"]
        )
    daily_reports = reports.build_standard_report(
        _ensure_event_date(events), per=[EVENT_DATE]
    )
    table = get_or_create_table(daily_reports, reports_path, partition_by=EVENT_DATE)
    table.replace(daily_reports)
    return table


def filter_events_by_date(events: DataFrame, day: date) -> DataFrame:
    """Return the events for one UTC day, including the ``event_date`` column."""
    return _ensure_event_date(events).filter(F.col(EVENT_DATE) == day)


def restate_days(
    events: DataFrame, reports_path: str, partitions: Collection[str]
) -> Table:
    """Recompute and overwrite the given report partitions. ``events`` must hold all events for those dates."""
    daily_reports = reports.build_standard_report(events, per=[EVENT_DATE])
    table = get_or_create_table(daily_reports, reports_path, partition_by=EVENT_DATE)
    table.replace_parts(daily_reports, emptied=partitions)
    return table


def store_player_sketches(events: DataFrame, sketches_path: str) -> Table:
    """Append daily active player sketches to a table.

    Sketches for the same day merge by union, so late events can be appended later and duplicates are harmless.
    """
    daily_sketches = sketches.build_daily_player_sketches(events)
    table = get_or_create_table(daily_sketches, sketches_path)
    table.append(daily_sketches)
    return table


def _ensure_event_date(events: DataFrame) -> DataFrame:
    return events if EVENT_DATE in events.columns else with_event_time(events)


def _format_line(row: Row) -> str:
    """Format a report row, quoting the name to distinguish nulls, empty strings and surrounding whitespace."""
    amount = "null" if row.amount is None else f"{row.amount:,}"
    return f"{row.place:>6}  {amount:>20}  {json.dumps(row.group_name, ensure_ascii=False)}"
