"""Data quality and maintenance queries over the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs import maintenance, retention
from playlake.jobs.archive import export_lake
from playlake.operators import quality
from playlake.sources.dataset import Dataset
from playlake.sources.scratch import new_scratch_table_path


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lake column: nulls, empty strings, distinct values and value range."""
    return quality.profile_columns(Dataset(spark, data_dir).lake)


def player_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose events violate the game rules."""
    return quality.find_rule_violations(Dataset(spark, data_dir).lake)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake's events into a new table, and return it."""
    return maintenance.deduplicate(
        Dataset(spark, data_dir).lake, new_scratch_table_path(spark)
    ).read()


def lake_partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake partitioned by event date, and return the published table."""
    return maintenance.publish_by_day(
        Dataset(spark, data_dir).lake, new_scratch_table_path(spark)
    ).read()


def lake_export_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake as an NDJSON archive, and return its lines."""
    return export_lake(
        Dataset(spark, data_dir).lake, new_scratch_table_path(spark)
    ).read()


def lake_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events before 2026-03-15 in a copy of the lake, and report on the rollup plus the retained events."""
    lake = maintenance.bootstrap_lake(
        Dataset(spark, data_dir).lake, new_scratch_table_path(spark), by_day=True
    )
    totals_path = new_scratch_table_path(spark)
    retention.expire_events(spark, lake.path, totals_path, date(2026, 3, 15))
    return retention.all_time_report(spark, lake.path, totals_path)
