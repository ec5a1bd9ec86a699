"""Nightly incremental load: appends new and late log events to the published lake and restates affected days."""

from pyspark.sql import functions as F

from playlake.jobs.reporting import restate_days
from playlake.operators.event_time import with_event_time
from playlake.operators.parsing import parse_events
from playlake.schema import LOG_POSITION_COLUMNS
from playlake.sources.log import Log, Offsets
from playlake.sources.scratch import brief_copy
from playlake.sources.table import Table

_NEXT_OFFSETS = "next_offsets"
_UNREPORTED_DAYS = "unreported_days"


def refresh_changed_days(
    log: Log, start: Offsets, lake_path: str, reports_path: str
) -> None:
    """Append new log events to a date-partitioned lake and recompute the reports for the affected days.

    ``start`` applies only to the first run; later runs resume from the committed offsets. The offsets and the
    days with pending reports are committed together with the events, so a retry after a failure neither
    duplicates events nor skips reports.
    """
    lake = Table(log.spark, lake_path)
    state = lake.resume()
    start = dict(state.notes.get(_NEXT_OFFSETS, start))
    pending_days = state.notes.get(_UNREPORTED_DAYS, [])
    with brief_copy(
        with_event_time(parse_events(log.read(start), keep=LOG_POSITION_COLUMNS))
    ) as events:
        if end_offsets := dict(
            events.groupBy("log_partition").agg(F.max("log_offset") + 1).collect()
        ):
            pending_days = sorted({*pending_days, *lake.parts_of(events)})
            metadata = {
                _NEXT_OFFSETS: sorted((start | end_offsets).items()),
                _UNREPORTED_DAYS: pending_days,
            }
            lake.append(
                events.select(*lake.layout.schema.names), notes=metadata, based_on=state
            )
    if pending_days:
        restate_days(lake.read(pending_days), reports_path, pending_days)
        lake.annotate({_UNREPORTED_DAYS: []})
