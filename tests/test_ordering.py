"""Sliced running aggregates match standard window functions, and slice sizes stay bounded."""

import random

import pytest
from pyspark.sql import functions as F

from playlake.functions import ordering
from playlake.functions.frames import create_small_dataframe
from playlake.functions.ordering import OrderedFrame, highest, last_non_null, total
from playlake.functions.slicing import SLICE_ROWS_SETTING, find_slice_boundaries
from playlake.session import default_settings
from tests.support.compare import to_multiset, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    values = [
        (
            rng.choice(["hot"] * 5 + ["", "b", None]),
            rng.choice([None, *range(9)]),
            f"é{row}",
            rng.choice([None, None, -4, 1, 9]),
        )
        for row in range(400)
    ]
    return create_small_dataframe(
        spark, values, "k STRING, coarse INT, fine STRING, v BIGINT"
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 10_000])
def test_sliced_aggregates_match_window_functions(spark, rows, slice_rows):
    preceding = "OVER (PARTITION BY k ORDER BY coarse, fine ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = rows.selectExpr(
        "*",
        f"coalesce(sum(v) {preceding}, 0) AS a",
        f"max(v) {preceding} AS b",
        f"last(v, true) {preceding} AS c",
    ).selectExpr("*", "sum(a) OVER (PARTITION BY k ORDER BY coarse, fine) AS d")
    with default_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        ordered = OrderedFrame.by(rows, ["k"], ["coarse", "fine"])
    value = F.col("v")
    actual = ordered.before(
        a=total(value), b=highest(value), c=last_non_null(value)
    ).through(d=total(F.col("a")))
    assert to_multiset(actual.rows.select(*expected.columns)) == to_multiset(expected)


def test_duplicate_rows_are_collapsed_and_get_distinct_row_numbers(rows, small_slices):
    duplicates_df = rows.select("k", "coarse")
    ordered = OrderedFrame.by(duplicates_df, ["k"], ["coarse"])
    assert ordered.folded
    expected = duplicates_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY k ORDER BY coarse)"
    )
    assert to_multiset(ordering.with_row_number(ordered, "place")) == to_multiset(
        expected
    )


def test_slice_assignment_is_independent_of_partitioning(rows, small_slices):
    slices = find_slice_boundaries(rows, ["k"], ["coarse", "fine"])
    assert to_multiset(slices.assign(rows, "slice")) == to_multiset(
        slices.assign(rows.repartition(5), "slice")
    )


def test_ranks_with_large_ties(rows, small_slices):
    expected = rows.selectExpr("*", "rank() OVER (ORDER BY v DESC NULLS LAST)")
    assert to_multiset(
        ordering.with_rank(rows, "v", unique="fine", name="place")
    ) == to_multiset(expected)


@pytest.mark.parametrize("time", ["timestamp_micros(id)", "timestamp_micros(123456)"])
def test_hot_key_is_split_across_slices(spark, time):
    skewed_df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 50) AS k", f"{time} AS time", "id"
    )
    slice_sizes = (
        OrderedFrame.by(skewed_df, ["k"], ["time", "id"])
        .rows.groupBy("k", ordering.SLICE)
        .count()
    )
    assert slice_sizes.selectExpr("max(count)").first()[0] < 900_000 / 8


def test_heavily_duplicated_row_is_expanded_across_tasks(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 50) AS k", "IF(id % 3 = 0, 0, id) AS time"
    )
    expanded_df = (
        OrderedFrame.by(skewed_df, ["k"], ["time"])
        .unfolded()
        .withColumn("task", F.spark_partition_id())
    )
    agg_exprs = ("count(DISTINCT task)", "count(DISTINCT copy_no)", "max(copy_no)")
    task_count, distinct_copy_count, max_copy_no = (
        expanded_df.filter("k = -1").selectExpr(*agg_exprs).first()
    )
    assert task_count >= 4
    assert distinct_copy_count == max_copy_no == 300_000


def test_plan_stays_small_with_many_slices(spark):
    row_count = 400_000
    with default_settings(spark, {SLICE_ROWS_SETTING: "10"}):
        ordered = OrderedFrame.by(
            spark.range(row_count).withColumn("k", F.col("id") % 2), ["k"], ["id"]
        )
    numbered_df = ordering.with_row_number(ordered, "place")
    assert ordered.rows.select(ordering.SLICE).distinct().count() >= 40_000
    assert len(get_physical_plan(numbered_df)) < 100_000
    assert numbered_df.filter("place = id DIV 2 + 1").count() == row_count


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    uniform_df = spark.range(200_000).selectExpr("id DIV 20 AS k", "id")
    plan = get_physical_plan(
        OrderedFrame.by(uniform_df, ["k"], ["id"])
        .before(previous=last_non_null(F.col("id")))
        .rows
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
