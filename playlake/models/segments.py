"""Cluster players by activity level, zones visited and ring collection skill."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.schema import MAX_RINGS_PER_EVENT
from playlake.sources.scratch import cached, materialize

FEATURES = ("activity", "reach", "skill")

# Divisor for mean rings that puts skill on roughly the same scale as the two log features.
_RINGS_PER_SKILL_POINT = 25

# Bin width for each feature. Players in the same grid cell become one weighted training point.
_CELL_WIDTH = 0.05

_CELLS_PER_TASK = 100_000


def build_player_features(events_df: DataFrame) -> DataFrame:
    """Compute each player's ``activity`` (log event count), ``reach`` (log zone count) and ``skill``."""
    rings = F.col("rings_collected")
    mean_valid_rings = F.avg(F.when(rings.between(0, MAX_RINGS_PER_EVENT), rings))
    return events_df.groupBy("player_id").agg(
        F.ln(F.count("*")).alias("activity"),
        F.ln(1 + F.count_distinct("zone_name")).alias("reach"),
        F.zeroifnull(mean_valid_rings / _RINGS_PER_SKILL_POINT).alias("skill"),
    )


def segment_players(
    events_df: DataFrame, segments: int = 4, n_runs: int = 3
) -> DataFrame:
    """Return each player's features and k-means ``segment``, using the best of ``n_runs`` seeded runs.

    Training uses all players, aggregated into the cells of a fine grid. Bounded features limit the
    number of cells, so the cost per iteration is independent of the number of players.
    """
    features_df = materialize(build_player_features(events_df))
    cells_df = features_df.groupBy(
        *(F.floor(F.col(name) / _CELL_WIDTH) for name in FEATURES)
    ).agg(
        array_to_vector(F.array(*map(F.avg, FEATURES))).alias("features"),
        F.count("*").alias("weight"),
    )
    with cached(cells_df):
        cell_count = cells_df.count()
        if cell_count < 2:
            return features_df.withColumn("segment", F.lit(0))
        training_df = cells_df.coalesce(1 + cell_count // _CELLS_PER_TASK)
        fit = inheritable_thread_target(events_df.sparkSession)(_fit_kmeans)
        with ThreadPoolExecutor(n_runs) as pool:
            models = list(
                pool.map(
                    partial(fit, training_df, min(segments, cell_count)), range(n_runs)
                )
            )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    vectors_df = features_df.withColumn("features", array_to_vector(F.array(*FEATURES)))
    return best_model.transform(vectors_df).drop("features")


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=100,
        tol=_CELL_WIDTH / 10,
        weightCol="weight",
        predictionCol="segment",
    )
    return kmeans.fit(points)
