"""Detects hot keys and splits each into contiguous range slices that can be processed in parallel.

Slice boundaries are quantiles of a sample, so they adapt to skew: an evening traffic peak or a stuck clock
gets as many slices as it needs. They only determine which task processes a row and never affect results.
They are computed before any row is assigned, so a retried task produces the same slices.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.frames import Transform, with_columns_evaluated_once, unchanged
from playlake.session import get_parallelism

# Target number of rows per slice. By default each task gets several slices, which balances the load.
SLICE_ROWS_SETTING = "spark.playlake.sliceRows"
MIN_SLICE_ROWS = 25_000
_SLICES_PER_TASK = 8

# Past this limit slices grow in size instead of number, which bounds the sample and the boundary array.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 20


class SliceBoundaries(NamedTuple):
    """Slice boundaries for all hot keys, stored as one sorted array of key and order column structs."""

    sort_columns: Sequence[str]
    cuts: Column
    cut_count: int
    is_hot: Column
    has_large_tie: bool

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a slice ID column: the number of boundaries at or before the row for hot keys, otherwise 0.

        Uses a binary search unrolled into one projection per step, which unlike a loop supports codegen.
        """
        slice_id = F.col(output_col)
        sort_key = F.when(self.is_hot, F.struct(*self.sort_columns))
        sliced_df = df.withColumns({output_col: F.lit(0), "_place": sort_key})
        for power in reversed(range(self.cut_count.bit_length())):
            candidate_id = slice_id + 2**power
            should_advance = F.col("_place") >= F.try_element_at(
                self.cuts, candidate_id
            )
            sliced_df = sliced_df.withColumn(
                output_col, F.when(should_advance, candidate_id).otherwise(slice_id)
            )
        # For a join on the slice ID, Spark would otherwise inline every step, tripling the expression each time.
        return with_columns_evaluated_once(
            sliced_df.drop("_place"), {output_col: slice_id}
        )


def find_slice_boundaries(
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Transform = unchanged,
    row_count: int | None = None,
) -> SliceBoundaries | None:
    """Compute slice boundaries for ``transform(source_df)``, or return None if no key needs slicing.

    ``transform`` must be row-wise and is applied only to the sample. Pass ``row_count`` to avoid counting
    ``source_df``; an overestimate is fine.
    """
    spark = source_df.sparkSession
    row_count = source_df.count() if row_count is None else row_count
    slice_rows = _rows_per_slice(spark, row_count)
    if row_count <= slice_rows:
        return None
    step = min(_SAMPLES_PER_SLICE, math.floor(slice_rows))
    bounds_df = _select_boundaries(
        transform(source_df.sample(step / slice_rows, seed=0)), keys, order_by, step
    )
    bounds = bounds_df.toArrow()
    (stats,) = bounds.drop_columns("cuts").to_pylist()
    if not stats["cut_count"]:
        return None
    return SliceBoundaries(
        sort_columns=[*keys, *order_by],
        # Use a scalar subquery: a large array literal would be repeated many times in every query plan string.
        cuts=spark.createDataFrame(bounds, bounds_df.schema).select("cuts").scalar(),
        cut_count=stats["cut_count"],
        is_hot=_hot_key_pushdown_filter(bounds["cuts"][0].values, keys)
        & _key_hash(keys).isin(stats["hot_keys"]),
        has_large_tie=stats["has_large_tie"],
    )


def _rows_per_slice(spark: SparkSession, row_count: int) -> float:
    default_rows = max(
        MIN_SLICE_ROWS, row_count / (_SLICES_PER_TASK * get_parallelism(spark))
    )
    return max(
        float(spark.conf.get(SLICE_ROWS_SETTING, None) or default_rows),
        row_count / MAX_SLICES,
    )


def _select_boundaries(
    sample_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], step: int
) -> DataFrame:
    """Aggregate every ``step``-th sampled row per key into one row. Rare keys are unlikely to get a boundary."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    row = F.struct(*keys, *order_by)
    return (
        sample_df.select(
            row.alias("row"),
            _key_hash(keys).alias("key_hash"),
            F.row_number().over(window).alias("place"),
            F.lag(row, step).over(window).alias("cut_before"),
        )
        .filter(F.col("place") % step == 0)
        .agg(
            F.sort_array(F.collect_list("row")).alias("cuts"),
            F.count("*").alias("cut_count"),
            F.collect_set("key_hash").alias("hot_keys"),
            F.bool_or(F.col("row").eqNullSafe(F.col("cut_before"))).alias(
                "has_large_tie"
            ),
        )
    )


def _hot_key_pushdown_filter(bounds: pa.StructArray, keys: Sequence[str]) -> Column:
    """Match the first key, if a string, against the boundaries. Unlike a hash filter, this pushes down to Parquet."""
    if not keys or not pa.types.is_string(bounds.field(0).type):
        return F.lit(True)
    return F.isnull(keys[0]) | F.col(keys[0]).isin(
        bounds.field(0).unique().drop_null().to_pylist()
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
