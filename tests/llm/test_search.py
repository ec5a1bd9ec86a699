"""Test ball-tree search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm.ball_tree import BallTree
from playlake.llm.search import quantize, top_inner_products
from tests.llm.support import table
from tests.support.compare import to_multiset


def brute_force_top_k(queries: list, vectors: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_sharded_search_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    valid_rows = [
        (n, [rng.randint(-3, 3) for _ in range(4)] if n % 3 else [3, 3, 0, 0])
        for n in range(600)
    ]
    valid_rows += [
        (600, []),
        (610, [0, 0, 0, 0]),
        (620, [2**30, 1]),
        valid_rows[10],
        valid_rows[11],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (700, None), (710, [1, None]), (None, [9])],
        "vec_id long, vector array<long>",
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k=4, shard_values=130
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(
            [row for row in valid_rows if row[0] % 10 == 0], valid_rows, 4
        )
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [-1.0, 0.25]),
        (3, [math.inf, 0.0]),
        (4, [math.nan, 0.0]),
    ]
    vectors_df = table(spark, rows, "vec_id long, vector array<float>", "rank", "score")
    assert to_multiset(top_inner_products(vectors_df, vectors_df)) == to_multiset(
        [(1, 1, 2, -0.25), (2, 1, 1, -0.25)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], "vec_id long, vector array<long>")
    assert top_inner_products(empty_df, empty_df).collect() == []


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    vector = F.array(*map(F.lit, [0.999, -0.001, math.nan, -math.inf, None]))
    assert spark.range(1).select(quantize(vector, 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("seed", range(3))
def test_bounds_and_shared_threshold_prune_search_without_changing_results(seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-50, 50, (4_000, 3))
    queries = rng.integers(-50, 50, (40, 3))
    products = queries @ points.T
    expected = np.argsort(-products, axis=1, kind="stable")[:, :5]
    product_counts = []
    for thresholds in (np.full(40, -(2**62)), np.sort(products, axis=1)[:, -5]):
        tree = BallTree(points, leaf_rows=16)
        _, indices, _ = tree.search(
            queries, 5, thresholds, barred=np.zeros((40, 2), int)
        )
        assert indices.tolist() == expected.ravel().tolist()
        product_counts.append(tree.products)
    assert product_counts[1] < product_counts[0] < products.size / 3
