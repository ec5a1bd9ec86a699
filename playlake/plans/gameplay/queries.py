"""Gameplay queries over the lake."""

from pyspark.sql import DataFrame, SparkSession

from playlake.operators import engagement, peaks, scores, sessions, zones
from playlake.sources.dataset import Dataset


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each player's running score from their collected rings."""
    return scores.compute_running_scores(Dataset(spark, data_dir).lake)


def score_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose reported scores differ from the scores computed from their rings."""
    return scores.find_score_mismatches(Dataset(spark, data_dir).lake)


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's zone transition count and rate."""
    return zones.compute_zone_transitions(Dataset(spark, data_dir).lake)


def zone_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone transition matrix."""
    return zones.build_transition_matrix(Dataset(spark, data_dir).lake)


def zone_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's history of zone stays."""
    return zones.build_zone_stays(Dataset(spark, data_dir).lake)


def player_peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's busiest trailing one-minute window."""
    return peaks.compute_player_peak_activity(Dataset(spark, data_dir).lake)


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's events, splitting on inactivity gaps longer than 30 minutes."""
    return sessions.sessionize_events(Dataset(spark, data_dir).lake)


def game_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game run, including abandoned games."""
    return sessions.build_game_runs(Dataset(spark, data_dir).lake)


def gameplay_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who reach each stage of the gameplay funnel per day."""
    return engagement.gameplay_funnel(Dataset(spark, data_dir).lake)


def daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new players per day."""
    return engagement.daily_active_players(Dataset(spark, data_dir).lake)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new players."""
    return engagement.compute_retention_cohorts(Dataset(spark, data_dir).lake)


def concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent players per day."""
    return peaks.compute_peak_concurrency(Dataset(spark, data_dir).lake)
