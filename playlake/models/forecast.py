"""Forecast a day's hourly request volume from the preceding days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock

# Half-life of the exponential decay weights. Favouring recent days lets the forecast track growth.
HALF_LIFE_DAYS = 14

_HOURS_PER_DAY = 24


def forecast_last_day(
    requests_df: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return actual request counts and an out-of-sample forecast for the 24 hours of the latest UTC day.

    Traffic has daily seasonality, so each hour is forecast as the recency-weighted mean of the same
    hour on all earlier days with traffic.
    """
    age = F.col("age")
    weight = F.when(age > 0, F.pow(0.5, age / half_life_days))
    weighted_mean = F.sum(weight * F.col("requests")) / F.sum(weight)
    recency_window = Window.partitionBy("hour_of_day").orderBy(F.desc("hour_start"))
    return (
        _count_hourly_requests(requests_df)
        .withColumn("age", F.row_number().over(recency_window) - 1)
        .groupBy("hour_of_day")
        .agg(
            F.max("hour_start").alias("hour_start"),
            F.min_by("requests", age).alias("actual_requests"),
            F.zeroifnull(weighted_mean).alias("predicted_requests"),
        )
        .drop("hour_of_day")
    )


def _count_hourly_requests(requests_df: DataFrame) -> DataFrame:
    """Count requests per hour for each UTC day with traffic, filling missing hours with 0."""
    hour_of_day = F.col("hour_of_day")
    hour_start = clock.add_seconds("day_start", hour_of_day.cast("bigint") * clock.HOUR)
    return (
        requests_df.groupBy(
            clock.period_start("received_at", clock.HOUR).alias("hour_start")
        )
        .count()
        .groupBy(clock.period_start("hour_start", clock.DAY).alias("day_start"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_start", "count"))).alias(
                "by_hour"
            )
        )
        .withColumn(
            "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
        )
        .select(
            hour_of_day,
            hour_start.alias("hour_start"),
            F.zeroifnull(F.try_element_at("by_hour", hour_start)).alias("requests"),
        )
    )
