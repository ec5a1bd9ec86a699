"""Incrementally update the standard report from the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.frames import create_small_dataframe
from playlake.operators import reports
from playlake.operators.parsing import parse_events
from playlake.operators.reports import LINE_KEY
from playlake.sources.log import Log
from playlake.sources.scratch import cached
from playlake.sources.table import BatchMarker, Table, get_or_create_table
from playlake.streaming import runner
from playlake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stateful_query


def start_live_report(
    log: Log,
    table_path: str,
    state_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a query that incrementally updates the five-section report, reading each event once.

    Each micro-batch ranks only the published lines and the groups it changed. A negative score can drop a
    top player below players outside that set, so the table at ``state_path`` stores all amounts as a fallback.
    Batches append their changes to it, and it is periodically compacted to the latest amount per key.
    """
    amounts_df = reports.aggregate_running_amounts(parse_events(log.stream()))
    report_table = Table(amounts_df.sparkSession, table_path).create(
        reports.REPORT_SCHEMA
    )
    state_table = get_or_create_table(
        amounts_df.withColumn("batch_id", F.lit(0).cast("bigint")), state_path
    )

    def publish_report(
        table: Table, changed_df: DataFrame, marker: BatchMarker
    ) -> None:
        with cached(_join_published_amounts(changed_df, table)) as lines_df:
            _write_changed_amounts(
                state_table,
                lines_df.filter("is_changed").select(*changed_df.columns),
                marker,
            )
            decreased_df = lines_df.filter(
                reports.is_player_line() & (F.col("amount") < F.col("shown_amount"))
            )
            candidates_df = (
                lines_df.select(*changed_df.columns)
                if decreased_df.isEmpty()
                else _read_latest_amounts(state_table)
            )
            table.replace(reports.rank_report_lines(candidates_df), marker)

    return start_stateful_query(
        amounts_df, report_table, checkpoint, trigger, write=publish_report
    )


def _write_changed_amounts(
    state_table: Table, changed_df: DataFrame, marker: BatchMarker
) -> None:
    state_table.append(
        changed_df.withColumn("batch_id", F.lit(marker.batch_id).cast("bigint")), marker
    )
    if (marker.batch_id + 1) % runner.COMPACT_EVERY == 0:
        state_table.replace(
            _read_latest_amounts(state_table).withColumn(
                "batch_id", F.lit(marker.batch_id).cast("bigint")
            )
        )


def _read_latest_amounts(state_table: Table) -> DataFrame:
    return (
        state_table.read()
        .groupBy(*LINE_KEY)
        .agg(F.max_by("amount", "batch_id").alias("amount"))
    )


def _join_published_amounts(changed_df: DataFrame, report_table: Table) -> DataFrame:
    """Return each changed or published group with its current ``amount`` and published ``shown_amount``."""
    if report_table.resume().writes:
        published_df = report_table.read()
    else:
        published_df = create_small_dataframe(
            report_table.spark,
            [(reports.TOTAL.name, 1, None, 0)],
            reports.REPORT_SCHEMA,
        )
    is_new = F.isnull("place")
    return (
        changed_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy(*LINE_KEY)
        .agg(
            F.max_by("amount", is_new).alias("amount"),
            F.max(F.when(~is_new, F.col("amount"))).alias("shown_amount"),
            F.bool_or(is_new).alias("is_changed"),
        )
    )
