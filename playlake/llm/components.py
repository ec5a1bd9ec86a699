"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.frames import StagingTables, prepare_for_skew_join


def find_component_roots(edges: DataFrame, staging: StagingTables) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Each edge must point from ``node`` to a smaller ``parent``. The number of iterations is logarithmic
    in the component size, and no task has to hold all the edges of a node.
    """
    edges = staging.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = staging.store(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("least")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(_min_parents(edges), "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_child").alias("is_child")
    )
    return degrees.filter("is_child AND degree > 1").count() == 0
