"""Predict which players will return in the week after a cutoff."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.engagement import aggregate_player_days
from playlake.sources.scratch import cached, materialize

HORIZON_DAYS = 7

# Training snapshots are taken this many days before the cutoff. Each lag is at least a full horizon,
# so no label depends on events on or after the cutoff.
_TRAINING_LAGS = (7, 8, 9, 10, 14, 21)

# Cap on the recency feature: players inactive for longer have effectively churned.
_MAX_INACTIVE_DAYS = 28

# Features are small integers to keep the number of distinct feature vectors low.
_HISTORY_FEATURES = (
    "days_away",
    "days_last_week",
    "days_last_fortnight",
    "event_doublings",
)


def predict_returns(events_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict each previously seen player's probability of an event in the week starting on UTC day ``cutoff``.

    Fits a logistic regression on recency and frequency features from earlier weeks. Events on or
    after the cutoff are excluded.
    """
    histories_df = materialize(_build_player_histories(events_df, cutoff))
    players_df = histories_df.filter("lag = 0")
    # There are at most 28 x 8 x 8 x 64 distinct histories regardless of player count, and each becomes one
    # weighted example. Using a single sorted partition makes training deterministic.
    training_df = (
        histories_df.filter("lag > 0")
        .groupBy(*_HISTORY_FEATURES, "label")
        .agg(F.count("*").alias("weight"))
        .repartition(1)
        .sortWithinPartitions(*_HISTORY_FEATURES, "label")
        .transform(_with_features)
    )
    with cached(training_df):
        label_counts = dict(training_df.groupBy("label").sum("weight").collect())
        if len(label_counts) == 2:
            model = LogisticRegression(weightCol="weight", regParam=0.001).fit(
                training_df
            )
            players_df, probability = (
                model.transform(_with_features(players_df)),
                vector_to_array("probability")[1],
            )
        else:
            # The classifier needs both classes, so fall back to the Laplace-smoothed return rate.
            probability = F.lit(
                (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
            )
    return players_df.select(
        "player_id", "events_before", probability.alias("return_probability")
    )


def _build_player_histories(events_df: DataFrame, cutoff: date) -> DataFrame:
    """Build each player's point-in-time features and label at the cutoff (``lag`` 0) and at each training lag."""
    days_ago = F.date_diff(F.lit(cutoff), "event_date") - F.col("lag")
    events_before = F.sum(F.when(days_ago > 0, F.col("event_count")))
    return (
        aggregate_player_days(events_df)
        .filter(F.col("event_date") < cutoff)
        .withColumn("lag", F.explode(F.lit([0, *_TRAINING_LAGS])))
        .groupBy("player_id", "lag")
        .agg(
            events_before.alias("events_before"),
            F.least(
                F.min(F.when(days_ago > 0, days_ago)), F.lit(_MAX_INACTIVE_DAYS)
            ).alias("days_away"),
            F.count_if(days_ago.between(1, 7)).alias("days_last_week"),
            F.count_if(days_ago.between(1, 14)).alias("days_last_fortnight"),
            F.floor(F.log2(events_before)).alias("event_doublings"),
            F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0))
            .cast("double")
            .alias("label"),
        )
        .filter("events_before > 0")
    )


def _with_features(histories: DataFrame) -> DataFrame:
    features = F.array(
        F.ln("days_away"),
        F.log1p("days_last_week"),
        F.log1p("days_last_fortnight"),
        "event_doublings",
    )
    return histories.withColumn("features", array_to_vector(features))
