"""Exact maximum inner product search (MIPS) using branch and bound over one ball tree per shard."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playlake.llm.arrays import element_indices
from playlake.llm.ball_tree import BallTree
from playlake.llm.frames import StagingTables, keep

# Each wave (batch of shards) multiplies the cumulative number of searched shards by this factor.
_WAVE_GROWTH = 16


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long. Null, infinite and NaN components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(_is_finite(x), F.floor(x * scale)),
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, shard_values: int = 2**21
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. Vectors are hash-partitioned into
    shards, and queries into blocks, of about ``shard_values`` components; a task holds one of each. Shards
    are searched in waves of increasing size, using the kth best score from earlier waves as a lower bound.

    A query never matches its own id, and ties go to the smaller id. A query with fewer than ``k`` candidates
    returns them all. Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Duplicate rows are treated as separate candidates and separate
    queries. Integer vectors produce exact long scores, and raise an error if those could overflow.
    """
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    numeric_type = "long" if is_integral else "double"
    schema = f"row_id long, query_id long, vec_id long, score {numeric_type}"
    rank = F.row_number().over(
        Window.partitionBy("row_id").orderBy(F.desc("score"), "vec_id")
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism

    with StagingTables() as staging:
        queries, vectors = staging.store(
            _select_valid_vectors(queries, numeric_type)
        ), staging.store(_select_valid_vectors(vectors, numeric_type))
        num_blocks = _estimate_num_partitions(queries, shard_values)
        num_shards = max(_estimate_num_partitions(vectors, shard_values), parallelism)
        queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("row_id"), num_blocks).cast("int")
        )
        vectors = vectors.withColumn(
            "shard", F.pmod(F.xxhash64("row_id"), num_shards).cast("int")
        )
        top_k_df, bounded_queries_df = None, queries.withColumn(
            "floor", F.lit(None).cast(numeric_type)
        )
        for first_shard, last_shard in _iter_wave_ranges(num_shards):
            shard_queries_df = bounded_queries_df.withColumn(
                "shard", F.explode(F.sequence(F.lit(first_shard), F.lit(last_shard)))
            )
            candidates_df = vectors.filter(
                F.col("shard").between(first_shard, last_shard)
            )
            candidates_df = candidates_df.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
            )
            cogrouped = shard_queries_df.groupBy("shard", "block").cogroup(
                candidates_df.groupBy("shard", "block")
            )
            matches_df = cogrouped.applyInArrow(partial(_search_shard, k=k), schema)
            matches_df = (
                matches_df
                if top_k_df is None
                else matches_df.unionByName(top_k_df.drop("rank"))
            )
            top_k_df = staging.store(
                matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
            lower_bounds_df = top_k_df.filter(F.col("rank") == k).select(
                "row_id", F.col("score").alias("floor")
            )
            bounded_queries_df = queries.join(lower_bounds_df, "row_id", "left")
        return keep(top_k_df.select("query_id", "rank", "vec_id", "score"))


def _is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", _is_finite)
    ).select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("vec_id").cast("long"),
        F.col("vector").cast(f"array<{numeric_type}>"),
    )


def _estimate_num_partitions(df: DataFrame, values_per_partition: int) -> int:
    row_count, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(math.ceil(row_count * (max_dim or 1) / values_per_partition), 1)


def _iter_wave_ranges(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last shard index (inclusive) of each wave."""
    end = 0
    while end < num_shards:
        start = end
        end = min(max(end * _WAVE_GROWTH, 1), num_shards)
        yield start, end - 1


def _search_shard(queries: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    min_score = (
        -np.iinfo(np.int64).max
        if pa.types.is_integer(queries["floor"].type)
        else -np.inf
    )
    lower_bounds = queries["floor"].fill_null(min_score).to_numpy()
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_idx = np.empty(0, int)
    match_idx = np.empty(0, int)
    scores = lower_bounds[:0]
    if len(vec_ids) and len(query_ids):
        matrix = _to_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *queries["vector"].chunks])
        )
        self_match_ranges = np.column_stack(
            [np.searchsorted(vec_ids, query_ids, side) for side in ("left", "right")]
        )
        query_idx, match_idx, scores = BallTree(matrix[: len(vec_ids)]).search(
            matrix[len(vec_ids) :], k, lower_bounds, self_match_ranges
        )
    row_ids = queries["row_id"].to_numpy()[query_idx]
    return pa.table(
        {
            "row_id": row_ids,
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[match_idx],
            "score": scores,
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[element_indices(lengths)] = values
    if values.dtype == np.int64 and np.linalg.norm(matrix, axis=1).max() ** 2 >= 2**63:
        raise OverflowError(
            "inner products of these integer vectors may not fit 64 bits"
        )
    return matrix
