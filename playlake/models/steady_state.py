"""Rank zones by steady-state visit share, using PageRank on the graph of player zone transitions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.zones import find_zone_entries
from playlake.sources.scratch import materialize

# Probability that the random walk follows an observed transition instead of teleporting to a random zone.
DAMPING = 0.85

_ITERATIONS_PER_JOB = 8


def compute_zone_steady_state(
    events_df: DataFrame, damping: float = DAMPING, tolerance: float = 1e-12
) -> DataFrame:
    """Return each zone's ``moves_out`` and ``visit_share``, with an L1 error of at most ``tolerance``.

    Runs power iteration from a uniform distribution. Each iteration propagates shares along the transitions and
    spreads the teleport and dangling-node mass evenly over all zones. That term only scales the result, so it is
    held constant for several iterations, which then run as one job with no global aggregation between them.
    """
    # A null ``from_zone`` marks a player's first entry. It is not a transition, but it adds the zone as a node.
    edges_df = materialize(
        find_zone_entries(events_df)
        .groupBy("from_zone", "to_zone")
        .agg(F.count("*").alias("moves"))
    )
    zones_df = materialize(
        edges_df.selectExpr(
            "stack(2, from_zone, moves, to_zone, 0L) AS (zone_name, moves)"
        )
        .filter(F.isnotnull("zone_name"))
        .groupBy("zone_name")
        .agg(F.sum("moves").alias("moves_out"))
    )
    zone_count = zones_df.count()
    links_df = materialize(_build_transition_links(edges_df, zones_df, damping))
    shares_df = zones_df.withColumn("visit_share", F.lit(1 / max(zone_count, 1)))
    dangling_mass = 0.0
    # Each iteration multiplies the error by at most ``damping``; the factor of two allows for renormalization.
    for _ in range(
        2 * math.ceil(math.log(tolerance / 2, damping) / _ITERATIONS_PER_JOB)
        if zone_count
        else 0
    ):
        for _ in range(_ITERATIONS_PER_JOB):
            shares_df = _propagate_shares(
                shares_df,
                links_df,
                jump=(1 - damping + damping * dangling_mass) / zone_count,
            )
        shares_df = materialize(shares_df)
        sum_exprs = (
            "visit_share",
            "if(moves_out = 0, visit_share, 0)",
            "abs(visit_share - share_before)",
        )
        total, dangling_sum, l1_delta = shares_df.selectExpr(
            *(f"sum({expr})" for expr in sum_exprs)
        ).first()
        shares_df = shares_df.withColumn("visit_share", F.col("visit_share") / total)
        dangling_mass = dangling_sum / total
        if 2 * l1_delta / total * damping / (1 - damping) <= tolerance:
            break
    return shares_df.select("zone_name", "moves_out", "visit_share")


def _build_transition_links(
    edges_df: DataFrame, zones_df: DataFrame, damping: float
) -> DataFrame:
    """Return damped transition probabilities (``chance``), plus zero-weight self-loops to retain each zone's row."""
    transitions_df = edges_df.withColumnRenamed("from_zone", "zone_name").join(
        zones_df, "zone_name"
    )
    probability = damping * F.col("moves") / F.col("moves_out")
    return transitions_df.select(
        "zone_name", "to_zone", probability.alias("chance")
    ).union(
        zones_df.select("zone_name", F.col("zone_name").alias("to_zone"), F.lit(0.0))
    )


def _propagate_shares(
    shares_df: DataFrame, links_df: DataFrame, jump: float
) -> DataFrame:
    return (
        shares_df.join(links_df, "zone_name")
        .groupBy("to_zone")
        .agg(
            F.expr("max(if(zone_name = to_zone, moves_out, NULL)) AS moves_out"),
            F.expr("max(if(zone_name = to_zone, visit_share, NULL)) AS share_before"),
            (F.expr("sum(visit_share * chance)") + jump).alias("visit_share"),
        )
        .withColumnRenamed("to_zone", "zone_name")
    )
