"""Estimates and predictions over the dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs.reporting import store_player_sketches
from playlake.models import anomalies, forecast, returns, segments, steady_state
from playlake.operators import sketches
from playlake.sources.dataset import Dataset
from playlake.sources.scratch import new_scratch_table_path

RETURN_CUTOFF = date(2026, 3, 19)


def approx_rolling_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a player sketch per day, and use the stored sketches to estimate daily and seven-day active players."""
    sketch_table = store_player_sketches(
        Dataset(spark, data_dir).lake, new_scratch_table_path(spark)
    )
    return sketches.estimate_rolling_players(sketch_table.read())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of scores per zone."""
    return sketches.estimate_score_quantiles(Dataset(spark, data_dir).lake)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate device-to-log delay percentiles."""
    return sketches.estimate_delay_quantiles(Dataset(spark, data_dir).log.read())


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: player IDs that account for a disproportionate share of events."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).lake)


def zone_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of zone visits."""
    return steady_state.compute_zone_steady_state(Dataset(spark, data_dir).lake)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into four segments by activity, reach and skill."""
    return segments.segment_players(Dataset(spark, data_dir).lake)


def player_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = RETURN_CUTOFF
) -> DataFrame:
    """Predict each player's probability of playing in the week starting at ``cutoff``."""
    return returns.predict_returns(Dataset(spark, data_dir).lake, cutoff)


def ingest_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest day's hourly request counts with a forecast based on the preceding days."""
    return forecast.forecast_last_day(Dataset(spark, data_dir).requests)


def player_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by an anomaly score based on their pace, rings and score changes."""
    return anomalies.compute_anomaly_scores(Dataset(spark, data_dir).lake)
