"""Spark sessions and settings.

The library runs in any session: no result depends on the session's time zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Each job has a dedicated session and runs the same plans for every batch, so generated code is cached
# and shared across its streams.
JOB_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Session settings required by the Delta Lake connector. Its JAR must be on the classpath.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(app_name: str = "playlake", *, delta: bool = False) -> SparkSession:
    """Get or create a job's session. Master, memory and partition counts come from ``spark-submit``."""
    settings = JOB_SETTINGS | (DELTA_SETTINGS if delta else {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, otherwise the default parallelism (one task per core)."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return Spark's shuffle partition count before AQE coalesces small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
