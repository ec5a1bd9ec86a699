"""Test the physical plan properties that determine query performance on large tables."""

import re

import pytest

from playlake.operators import log_health, peaks, reports
from playlake.plans.catalog import get_all_queries, get_topic_queries
from playlake.sources.dataset import Dataset
from tests.support.build import make_dataframe, lake_row
from tests.support.compare import get_physical_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("total_events", ""),
        ("events_by_type", "event_type:string"),
        ("rings_by_character", "character_name:string,rings_collected:int"),
        ("top_players_by_score", "player_id:string,current_score:int"),
        ("daily_active_players", "player_id:string,timestamp_text:string"),
        ("gameplay_funnel", "player_id:string,timestamp_text:string,event_type:string"),
        ("ingest_peak_rate", "received_at:timestamp"),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, small_dir, name, columns):
    plan = get_physical_plan(get_all_queries()[name](spark, small_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [columns]


def test_full_report_uses_one_scan_and_one_shuffle(spark, small_dir):
    plan = get_physical_plan(
        reports.aggregate_report_measures(Dataset(spark, small_dir).lake)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_drilldown_does_not_shuffle_by_player_after_expand(spark, small_dir):
    after_expand, before_expand = re.split(
        "Expand|Generate",
        get_physical_plan(reports.build_drilldown(Dataset(spark, small_dir).lake)),
    )
    assert not re.search("Exchange .*player_id", after_expand)
    # A hot key's events are partially aggregated before being shuffled to a single task.
    assert "partial_count" in before_expand.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("flood", "shuffle_keys"),
    [
        (0, ["player_id", "player_id hour_no"]),
        (200, ["player_id", "player_id hour_no", "player_id hour_no ms"]),
    ],
)
def test_peak_activity_reshuffles_events_only_when_skewed(
    spark, small_slices, flood, shuffle_keys
):
    rows = [lake_row(f"player {i}") for i in range(30)] + [lake_row("script")] * flood
    plan = get_physical_plan(
        peaks.compute_player_peak_activity(make_dataframe(spark, "lake_events", rows))
    )
    assert [
        " ".join(re.findall(r"(\w+)#", exchange))
        for exchange in re.findall("Exchange .*", plan)
    ] == shuffle_keys


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("top_players_by_score", "TakeOrderedAndProject"),
        ("top_players_final_score", "TakeOrderedAndProject"),
        ("zone_leaderboards", "WindowGroupLimit .* Partial"),
    ],
)
def test_leaderboards_apply_top_n_limit_per_partition(spark, small_dir, name, operator):
    assert re.search(
        operator, get_physical_plan(get_all_queries()[name](spark, small_dir))
    )


def test_offset_gap_detection_prunes_payload_and_yields_few_ranges(spark, small_dir):
    plan = get_physical_plan(
        log_health.find_contiguous_offset_ranges(Dataset(spark, small_dir).log.read())
    )
    assert (
        "ReadSchema: struct<log_offset:bigint,log_partition:bigint,logged_at:timestamp>"
        in plan
    )

    offsets = spark.range(1_000_000).where("id != 77")
    records = offsets.selectExpr(
        "0L AS log_partition", "id AS log_offset", "now() AS logged_at"
    )
    assert log_health.find_contiguous_offset_ranges(records).count() < 5_000


def test_hot_key_filter_is_pushed_down_to_summary_scan(spark, small_dir, small_slices):
    assert "PushedFilters: [Or(IsNull(player_id),In(player_id" in get_physical_plan(
        get_all_queries()["running_score"](spark, small_dir)
    )


def test_offset_range_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(Dataset(spark, small_dir).log.read(end={1: 50}))
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(log_partition,1\), LessThan\(log_offset", plan
    )


@pytest.mark.parametrize(
    "name", [*get_topic_queries("gameplay"), "consumer_lag", "edge_log_reconciliation"]
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, small_dir, name):
    plan = get_physical_plan(get_all_queries()[name](spark, small_dir))
    # Skip the subquery plan (lines prefixed with a colon), which only ever processes consumer offsets.
    main_plan = plan if name != "consumer_lag" else re.sub(r"(?m)^ *:.*", "", plan)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )
    assert "SinglePartition" not in main_plan
