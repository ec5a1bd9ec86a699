"""Limits lake growth by rolling up old events into stored totals, leaving the all-time report unchanged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators import reports
from playlake.operators.event_time import with_event_time
from playlake.sources.lake import EVENT_DATE
from playlake.sources.table import Table, get_or_create_table

_ROLLUP_NUMBER = "rollup_no"


def expire_events(
    spark: SparkSession, lake_path: str, totals_path: str, cutoff: date
) -> None:
    """Roll up events before the UTC date ``cutoff`` into stored totals, then delete them from the lake.

    Events without a valid timestamp are retained. A date-partitioned lake drops its expired partitions; any
    other lake is rewritten. A rollup takes effect only once its number is recorded in the lake's metadata, in
    the same commit that deletes the events, so a failure between the two writes still counts each event once.
    """
    lake = Table(spark, lake_path)
    rollup_no = lake.resume().notes.get(_ROLLUP_NUMBER, 0) + 1
    is_date_partitioned = lake.layout.partition_by == EVENT_DATE
    events = lake.read() if is_date_partitioned else with_event_time(lake.read())
    is_expired = (F.col(EVENT_DATE) < cutoff).eqNullSafe(True)
    if (expired := events.filter(is_expired)).isEmpty():
        return
    totals = reports.aggregate_report_measures(expired).withColumn(
        _ROLLUP_NUMBER, F.lit(rollup_no)
    )
    get_or_create_table(totals, totals_path, partition_by=_ROLLUP_NUMBER).replace_parts(
        totals
    )
    if is_date_partitioned:
        lake.replace_parts(
            events.limit(0),
            emptied=lake.parts_of(expired),
            notes={_ROLLUP_NUMBER: rollup_no},
        )
    else:
        lake.replace(
            events.filter(~is_expired).select(*lake.layout.schema.names),
            notes={_ROLLUP_NUMBER: rollup_no},
        )


def all_time_report(spark: SparkSession, lake_path: str, totals_path: str) -> DataFrame:
    """Build the standard report over expired and retained events, with ``expired_rows`` and ``kept_rows`` per row.

    Run this as part of the retention job, since it completes that job's write if it was interrupted.
    """
    lake = Table(spark, lake_path)
    rollup_no = lake.resume().notes.get(_ROLLUP_NUMBER, 0)
    live = reports.aggregate_report_measures(lake.read())
    expired = (
        Table(spark, totals_path).read().filter(F.col(_ROLLUP_NUMBER) <= rollup_no)
        if rollup_no
        else live.limit(0)
    )
    return reports.build_combined_report(
        expired_rows=expired.drop(_ROLLUP_NUMBER), kept_rows=live
    )
