"""Tests for publishing to and reading from the event log, and for the queries that populate it."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from playlake.jobs.edge import publish_requests
from playlake.operators.log_health import find_offset_gaps
from playlake.plans.edge import queries
from playlake.session import default_settings
from playlake.sources.dataset import Dataset
from playlake.sources.log import FileLog, open_log
from playlake.sources.table import BatchMarker, Table
from tests.support import rules
from tests.support.build import (
    at,
    append_parquet_file,
    make_dataframe,
    log_record,
    payload,
    read_rows,
)
from tests.support.compare import to_multiset, get_physical_plan


def assert_is_keyed_log(records: list) -> None:
    """Assert that each key maps to one partition and each partition's offsets are unique and non-negative."""
    assert len({(r.msg_key, r.log_partition) for r in records}) == len(
        {r.msg_key for r in records}
    )
    for partition, record_count in Counter(r.log_partition for r in records).items():
        assert partition in (0, 1, 2)
        assert (
            len(
                {
                    r.log_offset
                    for r in records
                    if r.log_partition == partition and r.log_offset >= 0
                }
            )
            == record_count
        )


def group_by_key_in_log_order(records: list) -> dict[str, list]:
    records_by_key = defaultdict(list)
    for record in sorted(records, key=lambda record: record.log_offset):
        records_by_key[record.msg_key].append(record)
    return records_by_key


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_accepted_requests_are_logged_in_arrival_order(
    spark, request, small_slices, data
):
    data_dir = request.getfixturevalue(data)
    requests = read_rows(data_dir, "edge_requests")
    accepted_by_id = {
        row["request_id"]: row
        for row in requests
        if not rules.get_rejection_reasons(row["body"])
    }
    records = queries.edge_ingest_to_log(spark, data_dir).collect()

    assert sorted(record.request_id for record in records) == sorted(accepted_by_id)
    assert_is_keyed_log(records)
    for key, key_records in group_by_key_in_log_order(records).items():
        arrivals = [
            (accepted_by_id[record.request_id]["received_at"], record.request_id)
            for record in key_records
        ]
        assert arrivals == sorted(arrivals)
        for record in key_records:
            event = rules.only_object(accepted_by_id[record.request_id]["body"])
            assert (key, rules.only_object(record.msg_value)) == (
                event["playerId"],
                event,
            )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_migration_restores_event_time_order_per_player(
    spark, request, small_slices, data
):
    data_dir = request.getfixturevalue(data)
    lines_by_id = {
        row["line_id"]: row["line_text"] for row in read_rows(data_dir, "archive_lines")
    }
    records = queries.archive_to_log_migration(spark, data_dir).collect()

    def event_time_sort_key(record) -> tuple:
        event_time = rules.parse_timestamp(rules.parse_lake_row(record.msg_value)[1])
        return (event_time is None, event_time or datetime.min, -record.line_id)

    assert to_multiset(
        (r.line_id, r.msg_key, r.msg_value) for r in records
    ) == to_multiset(
        (line_id, rules.parse_lake_row(text)[0], text)
        for line_id, text in lines_by_id.items()
        if rules.parse_lake_row(text)
    )
    assert_is_keyed_log(records)
    for key_records in group_by_key_in_log_order(records).values():
        assert key_records == sorted(key_records, key=event_time_sort_key)
        assert [record.key_place for record in key_records] == list(
            range(1, len(key_records) + 1)
        )


def test_offsets_continue_across_batches_and_partitions_are_balanced(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        rows = [
            (900 * batch_id + n, at(batch_id), payload(f"player {n}"))
            for n in range(900)
        ]
        publish_requests(
            make_dataframe(spark, "edge_requests", rows),
            log,
            BatchMarker("edge", batch_id),
        )
    records = log.read_traced().collect()

    assert_is_keyed_log(records)
    assert all(
        [r.source_id // 900 for r in key_records] == [0, 1]
        for key_records in group_by_key_in_log_order(records).values()
    )
    assert min(Counter(record.log_partition for record in records).values()) > 500


def test_publish_validates_after_single_shuffle(
    spark, small_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df, *args, **kwargs: plans.append(get_physical_plan(df)),
    )
    publish_requests(Dataset(spark, small_dir).requests, FileLog(spark, str(tmp_path)))
    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "from_json" in after_shuffle and "from_json" not in before_shuffle


def test_hot_key_order_is_preserved_across_tasks_with_custom_partition_count(
    spark, tmp_path
):
    rows = [
        (n, at(-n), payload("shared" if n % 2 else f"player {n}")) for n in range(600)
    ]
    log = open_log(spark, str(tmp_path), partitions=7)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        publish_requests(make_dataframe(spark, "edge_requests", rows), log)
    records = log.read_traced().select("*", "_metadata.file_name").collect()
    hot_key_records = group_by_key_in_log_order(records)[b"shared"]

    assert {record.log_partition for record in records} == set(range(7))
    assert [record.source_id for record in hot_key_records] == list(range(599, 0, -2))
    assert len({record.file_name for record in hot_key_records}) == 8


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, [(0, 5), (0, 9), (1, 5)]),
        ({0: 6}, None, [(0, 9), (1, 5)]),
        ({0: 5}, {0: 9}, [(0, 5)]),
        ({}, {}, []),
    ],
)
def test_read_filters_by_offset_range(spark, tmp_path, start, end, expected):
    append_parquet_file(
        tmp_path,
        "event_log",
        [log_record(5, ""), log_record(9, ""), log_record(5, "", partition=1)],
    )
    records_df = FileLog(spark, str(tmp_path)).read(start, end)
    assert to_multiset(records_df.select("log_partition", "log_offset")) == to_multiset(
        expected
    )


def test_finds_gaps_within_between_and_across_offset_blocks(spark):
    gaps = [
        (-3, -2),
        (100, 100),
        (4_095, 4_096),
        (8_192, 12_287),
        (16_383, 16_383),
        (20_000, 40_000),
    ]
    gap_predicate = " OR ".join(
        f"id BETWEEN {first} AND {last}" for first, last in gaps
    )
    records_df = (
        spark.range(-10, 50_000)
        .filter(f"NOT ({gap_predicate})")
        .selectExpr(
            "0L AS log_partition",
            "id AS log_offset",
            "timestamp_seconds(-id) AS logged_at",
        )
    )
    gaps_df = find_offset_gaps(records_df).selectExpr(
        "first_missing",
        "last_missing",
        "-unix_seconds(logged_before)",
        "-unix_seconds(logged_after)",
    )
    assert to_multiset(gaps_df) == to_multiset(
        (first, last, first - 1, last + 1) for first, last in gaps
    )
