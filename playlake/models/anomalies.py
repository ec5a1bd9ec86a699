"""Rank players by how far their pace, rings and score changes deviate from the population baseline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.ordering import last_non_null, with_rank
from playlake.operators.event_time import with_event_time
from playlake.operators.scores import points
from playlake.operators.timelines import build_player_timelines
from playlake.sources.scratch import materialize

SIGNALS = ("pace", "rings", "score")

# Longer gaps between events are breaks in play and are excluded from the pace signal.
_MAX_EVENT_GAP_MS = 60_000

# Pseudo-count of baseline events per player, so that a single outlier does not flag the player as anomalous.
_PRIOR_EVENTS = 5


class _SignalBaseline(NamedTuple):
    """A signal's baseline mean, within-player variance and between-player variance net of sampling noise."""

    mean: float
    within: float
    between: float


def compute_anomaly_scores(events_df: DataFrame) -> DataFrame:
    """Return each player's per-signal deviations, combined anomaly score and rank.

    The baseline is each signal's mean and variance over all events, with players weighted equally so that
    a shared id or a bot cannot dominate it. A deviation is the distance of the player's mean from the baseline
    in standard errors, which accounts for between-player variance and small sample sizes.
    """
    moments_df = materialize(_compute_player_moments(_extract_event_signals(events_df)))
    baselines = moments_df.select(*map(_estimate_baseline, SIGNALS)).first()
    deviations = {
        signal: _deviation(F.col(signal), _SignalBaseline(*baselines[signal]))
        for signal in SIGNALS
    }
    magnitudes = [
        F.struct(F.abs(deviations[name]), F.lit(name).alias("signal"))
        for name in SIGNALS
    ]
    scored_df = moments_df.select(
        "player_id",
        "event_count",
        *(
            deviation.alias(f"{signal}_deviation")
            for signal, deviation in deviations.items()
        ),
        F.greatest(*magnitudes)["signal"].alias("main_signal"),
        F.sqrt(sum(deviation**2 for deviation in deviations.values())).alias(
            "anomaly_score"
        ),
    )
    return with_rank(
        scored_df, "anomaly_score", unique="player_id", name="anomaly_rank"
    )


def _extract_event_signals(events_df: DataFrame) -> DataFrame:
    """Compute per-event signals, log-scaled to limit the influence of extreme values.

    Events are deduplicated because retries do not reflect player behaviour. Events without a parseable
    timestamp still contribute to the rings signal.
    """
    timelines = build_player_timelines(events_df, ["rings_collected"])
    event = F.struct(*timelines.order)
    rings_collected = F.col("rings_collected").cast("double")
    rings_signal = (
        F.signum(rings_collected) * F.log1p(F.abs(rings_collected) / 100)
    ).alias("rings")
    null_time_df = (
        with_event_time(events_df)
        .filter("event_time IS NULL")
        .distinct()
        .select("player_id", rings_signal)
    )
    gap_ms = clock.millis_between("previous.event_time", "event_time")
    score_residual = F.col("current_score") - (
        F.col("previous.current_score") + points()
    )
    return (
        timelines.before(previous=last_non_null(event))
        .rows.filter(~event.eqNullSafe(F.col("previous")))
        .select(
            "player_id",
            F.when(gap_ms <= _MAX_EVENT_GAP_MS, F.log1p(gap_ms)).alias("pace"),
            rings_signal,
            F.log1p(F.abs(score_residual)).alias("score"),
        )
        .unionByName(null_time_df, allowMissingColumns=True)
    )


def _compute_player_moments(signals_df: DataFrame) -> DataFrame:
    def aggregate_moments(signal: str) -> Column:
        count = F.count(signal)
        mean = F.mean(signal)
        variance = F.variance(signal)
        return F.struct(
            count.alias("count"), mean.alias("mean"), variance.alias("variance")
        ).alias(signal)

    return signals_df.groupBy("player_id").agg(
        F.count("*").alias("event_count"), *map(aggregate_moments, SIGNALS)
    )


def _estimate_baseline(signal: str) -> Column:
    """Aggregate all players' moments into a struct with the fields of ``_SignalBaseline``."""
    moments = F.col(signal)
    within_variance = F.zeroifnull(F.avg(moments["variance"]))
    sampling_variance = within_variance * F.avg(
        F.try_divide(F.lit(1), moments["count"])
    )
    between_variance = F.greatest(
        F.var_pop(moments["mean"]) - sampling_variance, F.lit(0.0)
    )
    return F.struct(
        F.zeroifnull(F.avg(moments["mean"])), within_variance, between_variance
    ).alias(signal)


def _deviation(moments: Column, baseline: _SignalBaseline) -> Column:
    standard_error = F.sqrt(
        baseline.between + F.try_divide(F.lit(baseline.within), moments["count"])
    )
    shrinkage_factor = moments["count"] / (moments["count"] + _PRIOR_EVENTS)
    # Round to avoid dividing floating-point noise by a near-zero standard error when all players are identical.
    difference = F.round(moments["mean"] - baseline.mean, 9)
    return F.zeroifnull(shrinkage_factor * F.try_divide(difference, standard_error))
