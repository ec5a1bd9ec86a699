"""Upserts that maintain one row per key by rewriting only the partitions a batch affects."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.session import get_parallelism
from playlake.sources.scratch import cached
from playlake.sources.table import BatchMarker, CommitMetadata, Table

BUCKET = "bucket"

_BUCKET_COUNT_KEY = "buckets"


def get_or_create_player_table(spark: SparkSession, path: str, schema: str) -> Table:
    """Return a table hash-partitioned by ``player_id``. The bucket count is the parallelism at creation time."""
    table = Table(spark, path).create(f"{schema}, {BUCKET} INT", partition_by=BUCKET)
    if _BUCKET_COUNT_KEY not in table.resume().notes:
        table.annotate({_BUCKET_COUNT_KEY: get_parallelism(spark)})
    return table


def with_bucket(rows: DataFrame, table: Table) -> DataFrame:
    """Add the hash bucket column for a table created by ``get_or_create_player_table``."""
    num_buckets = table.resume().notes[_BUCKET_COUNT_KEY]
    return rows.withColumn(
        BUCKET, F.pmod(F.xxhash64("player_id"), num_buckets).cast("int")
    )


def merge(
    table: Table,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    mark: BatchMarker | None = None,
    notes: CommitMetadata | None = None,
) -> None:
    """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``."""
    if not table.resume().holds(mark):
        with cached(updates):
            existing = table.read([] if table.is_new() else table.parts_of(updates))
            table.replace_parts(merge_fn(existing, updates), mark=mark, notes=notes)


def upsert(
    table: Table,
    rows: DataFrame,
    mark: BatchMarker | None = None,
    notes: CommitMetadata | None = None,
    *,
    keys: Sequence[str],
) -> None:
    """Upsert ``rows`` by ``keys``. Rows with the same key must belong to the same partition."""

    def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        changed_keys = updates.select(F.struct(*keys).alias("changed_key"))
        return existing.join(
            changed_keys, F.struct(*keys) == F.col("changed_key"), "left_anti"
        ).unionByName(updates)

    merge(table, rows, apply_updates, mark, notes)
