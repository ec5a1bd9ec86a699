"""Shared Spark utilities for row keys, staging tables and skewed joins."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.frames import with_columns_evaluated_once
from playlake.session import default_settings
from playlake.sources.scratch import brief_copy, materialize

# Shuffle files are no longer needed once a staging table is written.
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_MAX_BROADCAST_VALUES = 2**22


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage, where they survive executor loss until the application ends."""
    with default_settings(rows.sparkSession, _STAGING_CONF):
        return materialize(rows)


class StagingTables(ExitStack):
    """Intermediate tables in shared storage that are deleted when the ``with`` block exits."""

    def __init__(self) -> None:
        super().__init__()
        self._copies: dict[DataFrame, ExitStack] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        cleanup_stack = self.enter_context(ExitStack())
        with default_settings(rows.sparkSession, _STAGING_CONF):
            staged_df = cleanup_stack.enter_context(brief_copy(rows))
        self._copies[staged_df] = cleanup_stack
        return staged_df

    def discard(self, rows: DataFrame) -> None:
        """Delete a staging table early. This is a no-op unless ``rows`` was returned by ``store``."""
        self._copies.pop(rows, ExitStack()).close()


def prepare_for_skew_join(agg_df: DataFrame, *keys: str) -> DataFrame:
    """Prepare an aggregate grouped by ``keys`` to be joined back to rows that may be skewed on those keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
    shuffle. Hiding the aggregate's partitioning from the planner forces that shuffle.
    """
    return with_columns_evaluated_once(agg_df, {key: F.col(key) for key in keys})


def broadcast_if_small(df: DataFrame, extra_values: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if it holds at most about four million values.

    Each row counts as one value per column, two for row overhead, and ``extra_values`` for its array elements.
    """
    n_values = df.agg(F.sum(F.lit(len(df.columns) + 2) + extra_values)).first()[0] or 0
    return F.broadcast(df) if n_values <= _MAX_BROADCAST_VALUES else df


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


class KeyedFrame:
    """A DataFrame with a unique ``row_id``, the join key for results computed on a subset of its columns.

    The id column is used if it is unique and non-null. Otherwise a surrogate key is generated and
    materialized, so that it stays stable across task retries.
    """

    def __init__(self, rows: DataFrame, id_column: str = "doc_id") -> None:
        self._key = unique_column_name(rows, "_row_id")
        ids = F.col(id_column).try_cast("long")
        self.count, n_distinct = rows.agg(F.count("*"), F.count_distinct(ids)).first()
        if n_distinct == self.count:
            self._rows = rows.withColumn(self._key, ids)
        else:
            self._rows = keep(
                rows.withColumn(self._key, F.monotonically_increasing_id())
            )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``row_id`` and ``columns``."""
        return self._rows.select(F.col(self._key).alias("row_id"), *columns)

    def attach(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join ``results`` to the rows on ``row_id``, overwriting existing columns of the same name."""
        results = results.withColumnRenamed("row_id", self._key)
        result_columns = [name for name in results.columns if name != self._key]
        return (
            self._rows.drop(*result_columns)
            .join(results, self._key, how)
            .drop(self._key)
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Anti-join the rows against the materialized table ``excluded_df`` on ``row_id``."""
        keys = excluded_df.select(F.col("row_id").alias(self._key))
        return self._rows.join(broadcast_if_small(keys), self._key, "left_anti").drop(
            self._key
        )
