"""Report queries over the lake."""

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs import reporting
from playlake.operators import leaderboards, reports
from playlake.sources.dataset import Dataset
from playlake.sources.scratch import new_scratch_table_path


def batch_aggregation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job: print the five-section report for the entire lake and return its rows."""
    return reporting.run_report(spark, Dataset(spark, data_dir).path("lake_events"))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five-section report for each event date and return the stored rows."""
    return reporting.store_daily_reports(
        Dataset(spark, data_dir).lake, new_scratch_table_path(spark)
    ).read()


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in the lake."""
    return reports.total_events(Dataset(spark, data_dir).lake)


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by event type, in descending order."""
    return reports.build_section_table(Dataset(spark, data_dir).lake, reports.BY_TYPE)


def top_players_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by sum of reported scores."""
    return leaderboards.top_players_by_score(Dataset(spark, data_dir).lake)


def events_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per zone, busiest first."""
    return reports.build_section_table(Dataset(spark, data_dir).lake, reports.PER_ZONE)


def rings_by_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total rings collected per character, in descending order."""
    return reports.build_section_table(
        Dataset(spark, data_dir).lake, reports.BY_CHARACTER
    )


def top_players_final_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by final score."""
    return leaderboards.top_players_by_final_score(Dataset(spark, data_dir).lake)


def report_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report metrics by event type, zone and character, including all subtotals."""
    return reports.build_drilldown(Dataset(spark, data_dir).lake)


def zone_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players in each zone."""
    return leaderboards.zone_leaderboards(Dataset(spark, data_dir).lake)


def player_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's totals and rank."""
    return leaderboards.player_rankings(Dataset(spark, data_dir).lake)
