"""The standard report over lake events, its individual sections, and a drilldown of its measures.

Throughout, null keys form their own group, and a sum with no non-null values is null.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.frames import create_small_dataframe
from playlake.functions.ordering import OrderedFrame, with_row_number
from playlake.session import get_shuffle_partitions
from playlake.sources.scratch import materialize

TOP_N = 10

REPORT_SCHEMA = "report_section STRING, place INT, group_name STRING, amount BIGINT"
LINE_KEY = ("report_section", "group_name")


class ReportSection(NamedTuple):
    """A report section: one measure from ``measure_aggregates``, grouped by the ``group`` column."""

    name: str
    title: str
    group: str | None
    measure: str


TOTAL = ReportSection("total_events", "Total events", None, "event_count")
BY_TYPE = ReportSection("events_by_type", "Events by type", "event_type", "event_count")
TOP_PLAYERS = ReportSection(
    "top_players", "Top players by cumulative score", "player_id", "total_score"
)
PER_ZONE = ReportSection(
    "events_per_zone", "Events per zone", "zone_name", "event_count"
)
BY_CHARACTER = ReportSection(
    "rings_by_character", "Rings by character", "character_name", "total_rings"
)
SECTIONS = (TOTAL, BY_TYPE, TOP_PLAYERS, PER_ZONE, BY_CHARACTER)

_DIMENSIONS = (BY_TYPE.group, PER_ZONE.group, BY_CHARACTER.group)


def measure_aggregates() -> list[Column]:
    """Return the aggregate expressions for the report's measures. All are additive across subsets of events."""
    return [
        F.count("*").alias("event_count"),
        F.sum("rings_collected").alias("total_rings"),
        F.sum("current_score").alias("total_score"),
    ]


def total_events(events: DataFrame) -> DataFrame:
    """Return a single row with the total event count."""
    return events.agg(F.count("*").alias(TOTAL.name))


def build_section_table(events: DataFrame, section: ReportSection) -> DataFrame:
    """Return all groups of a section by descending amount, breaking ties by group so retries are deterministic."""
    amounts = (
        events.groupBy(section.group)
        .agg(*measure_aggregates())
        .select(section.group, section.measure)
    )
    return amounts.orderBy(
        F.desc_nulls_last(section.measure), F.asc_nulls_last(section.group)
    )


def build_standard_report(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build all five report sections, either over all ``events`` or grouped by the ``per`` columns.

    The events are scanned once, so all sections reflect the same table snapshot. Without ``per``, an
    empty table still reports a total of 0.
    """
    contributions = aggregate_report_measures(events, per).select(
        *per, _explode_section_contributions()
    )
    return rank_report_lines(
        materialize(
            _sum_contributions(
                contributions if per else _with_default_total(contributions), per
            )
        ),
        per,
    )


def build_combined_report(**sources: DataFrame) -> DataFrame:
    """Combine several ``aggregate_report_measures`` results into one report, with an event count column per source."""
    tagged = (
        df.select(
            F.lit(name).alias("part"), "event_count", _explode_section_contributions()
        )
        for name, df in sources.items()
    )
    counts = [
        F.sum(F.when(F.col("part") == name, F.col("event_count")).otherwise(0)).alias(
            name
        )
        for name in sources
    ]
    contributions = _with_default_total(
        reduce(lambda acc, df: acc.unionByName(df), tagged)
    )
    amounts = materialize(
        contributions.groupBy(*LINE_KEY).agg(F.sum("amount").alias("amount"), *counts)
    )
    return rank_report_lines(amounts, keep=list(sources))


def aggregate_report_measures(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate the measures per player and per combination of event type, zone and character in one pass."""
    grouping_sets = [[*per, *_DIMENSIONS], [*per, TOP_PLAYERS.group]]
    return events.groupingSets(
        grouping_sets, *per, *_DIMENSIONS, TOP_PLAYERS.group
    ).agg(
        (F.grouping(TOP_PLAYERS.group) == 0).alias("is_player"), *measure_aggregates()
    )


def aggregate_running_amounts(events: DataFrame) -> DataFrame:
    """Compute the amount for every section and group in a single aggregation, as required for streaming."""
    row_measures = {
        "event_count": F.lit(1),
        "total_rings": F.col("rings_collected"),
        "total_score": F.col("current_score"),
    }
    return _sum_contributions(
        events.withColumns(row_measures).select(
            F.inline(_section_contributions(SECTIONS))
        )
    )


def rank_report_lines(
    amounts: DataFrame, per: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Rank the materialized group amounts within each section, passing through the ``keep`` columns.

    Each task limits its players to the top N before the shuffle. The other sections list every group,
    and group names are free text, so they are ranked without assuming low cardinality.
    """
    keys = [*per, "report_section"]
    sort_key = F.struct(
        F.isnull("amount").alias("no_amount"),
        F.negative("amount").alias("negated"),
        F.isnull("group_name").alias("no_name"),
        "group_name",
    )
    lines = amounts.withColumn("standing", sort_key)
    player_lines = (
        lines.filter(is_player_line())
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy("standing"))
        )
        .filter(F.col("place") <= TOP_N)
    )
    other_lines = with_row_number(
        OrderedFrame.by(lines.filter(~is_player_line()), keys, ["standing"]), "place"
    )
    return player_lines.unionByName(other_lines).select(
        *keys, F.col("place").cast("int"), "group_name", "amount", *keep
    )


def is_player_line() -> Column:
    """Check whether a row belongs to the top players section, the only one limited to the top N."""
    return F.col("report_section") == TOP_PLAYERS.name


def build_drilldown(events: DataFrame) -> DataFrame:
    """Build a cube of the report's measures over event type, zone and character, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). Events are aggregated
    to one row per player and combination, then repartitioned by player before being exploded into the eight
    grouping sets. Each task therefore counts a disjoint set of players, so the distinct counts are additive.
    """
    keys = ["rolled_up", *_DIMENSIONS]
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("event_count", "total_rings", "total_score")
    ]
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in zip(_DIMENSIONS, (4, 2, 1), strict=True)
    }
    # With no shuffle between them, a task holds both partial and final aggregates, so halve the partition size.
    num_partitions = 2 * get_shuffle_partitions(events.sparkSession)
    return (
        events.groupBy(*_DIMENSIONS, "player_id")
        .agg(*measure_aggregates())
        .repartition(num_partitions, "player_id")
        # Avoid ``cube``: Spark would lose the partitioning and shuffle all eight copies.
        .withColumn("rolled_up", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .withColumns(masked_dimensions)
        .groupBy(*keys, "player_id")
        .agg(*sum_aggs)
        .groupBy(*keys)
        .agg(*sum_aggs, F.count("player_id").alias("player_count"))
        .select(*keys, "event_count", "player_count", "total_rings", "total_score")
    )


def _section_contributions(sections: Sequence[ReportSection]) -> Column:
    """Build an array with one struct per section, holding the row's group and the amount it contributes."""

    def build_contribution(section: ReportSection) -> Column:
        group = F.col(section.group) if section.group else F.lit(None).cast("string")
        return F.struct(
            F.lit(section.name).alias("report_section"),
            group.alias("group_name"),
            F.col(section.measure).alias("amount"),
        )

    return F.array(*map(build_contribution, sections))


def _explode_section_contributions() -> Column:
    """Explode a row of ``aggregate_report_measures`` into one row per section it contributes to."""
    other_sections = [section for section in SECTIONS if section != TOP_PLAYERS]
    return F.inline(
        F.when(F.col("is_player"), _section_contributions([TOP_PLAYERS])).otherwise(
            _section_contributions(other_sections)
        )
    )


def _with_default_total(contributions: DataFrame) -> DataFrame:
    zero_total = create_small_dataframe(
        contributions.sparkSession,
        [(TOTAL.name, 0)],
        "report_section STRING, amount BIGINT",
    )
    return contributions.unionByName(zero_total, allowMissingColumns=True)


def _sum_contributions(contributions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return contributions.groupBy(*per, *LINE_KEY).agg(F.sum("amount").alias("amount"))
