"""Tests for batch job output and rerun behavior."""

import io
from datetime import date

import duckdb
import pytest
from pyspark.errors import PySparkException

from playlake.jobs import edge, maintenance, replay, reporting, totals
from playlake.jobs.compaction import compact
from playlake.plans.edge import queries as edge_queries
from playlake.plans.log import queries as log_queries
from playlake.schema import LAKE_COLUMNS
from playlake.sources.dataset import Dataset
from playlake.sources.files import read_lines
from playlake.sources.lake import get_or_create_lake_table, read_lake
from playlake.sources.log import FileLog
from playlake.sources.table import BatchMarker, Table
from tests.support import rules
from tests.support.build import (
    append_parquet_file,
    make_dataframe,
    lake_row,
    log_record,
    payload,
    read_rows,
)
from tests.support.compare import (
    read_with_spark_and_duckdb,
    to_multiset,
    get_physical_plan,
)

SECONDS_PER_DAY = 86_400
MULTI_DAY_EVENTS = [
    lake_row(),
    lake_row(),
    lake_row("bob", SECONDS_PER_DAY),
    lake_row("cy", "no clock"),
]


def test_printed_report_is_complete_and_not_truncated(spark, tmp_path):
    zones = [f"zone {n}" for n in range(30)] + ["far " * 500]
    append_parquet_file(
        tmp_path,
        "lake_events",
        [lake_row(zone=zone, rings=None, score=2**31 - 1) for zone in zones],
    )
    first_output = io.StringIO()
    retry_output = io.StringIO()
    reporting.run_report(spark, str(tmp_path), out=first_output)
    reporting.run_report(spark, str(tmp_path), out=retry_output)
    report = first_output.getvalue()

    assert report == retry_output.getvalue()
    assert report.startswith("Total events: 31\n")
    assert [section.splitlines()[0] for section in report.split("\n\n")[1:]] == [
        "Events by type",
        "Top players by cumulative score",
        "Events per zone",
        "Rings by character",
    ]
    assert all(f'"{zone}"' in report for zone in zones)
    assert f"{31 * (2**31 - 1):,}" in report


def test_daily_report_rerun_overwrites_only_target_date(spark, tmp_path):
    reporting.store_daily_reports(
        make_dataframe(spark, "lake_events", MULTI_DAY_EVENTS), str(tmp_path)
    )
    updated_df = make_dataframe(spark, "lake_events", MULTI_DAY_EVENTS * 5)
    table = reporting.store_daily_reports(updated_df, str(tmp_path), date(2026, 3, 6))
    daily_totals_df = (
        table.read()
        .filter("report_section = 'total_events'")
        .select("event_date", "amount")
    )
    assert to_multiset(daily_totals_df) == to_multiset(
        [(date(2026, 3, 5), 2), (date(2026, 3, 6), 5), (None, 1)]
    )


def test_published_table_supports_partition_pruning_and_external_readers(
    spark, tmp_path
):
    for _ in range(2):
        maintenance.publish_by_day(
            make_dataframe(spark, "lake_events", MULTI_DAY_EVENTS), str(tmp_path)
        )
    single_day_df = read_lake(spark, str(tmp_path)).filter(
        "event_date = DATE '2026-03-06'"
    )

    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(single_day_df)
    assert [row.player_id for row in single_day_df.collect()] == ["bob"]
    assert len(list(tmp_path.glob("event_date=*"))) == 3
    duckdb_result = duckdb.sql(
        f"SELECT count(*), count(event_time) FROM '{tmp_path}/**/*.parquet'"
    )
    assert duckdb_result.fetchall() == [(4, 3)]


def test_republishing_rewrites_only_changed_partitions(spark, tmp_path):
    initial_df = maintenance.publish_by_day(
        make_dataframe(spark, "lake_events", MULTI_DAY_EVENTS), str(tmp_path)
    ).read()
    updated_rows = [*MULTI_DAY_EVENTS, lake_row("late", 5), lake_row("lost", None)]
    table = maintenance.publish_by_day(
        make_dataframe(spark, "lake_events", updated_rows), str(tmp_path)
    )

    assert read_with_spark_and_duckdb(spark, table.path, *LAKE_COLUMNS) == to_multiset(
        updated_rows
    )
    unchanged_files = set(initial_df.inputFiles()) & set(table.read().inputFiles())
    assert [path.split("/")[-2] for path in unchanged_files] == [
        "event_date=2026-03-06"
    ]


def test_extreme_date_partitions_are_published_and_overwritten(spark, tmp_path):
    earliest_row = lake_row(time="0001-01-01T00:00:00+01:00")
    latest_row = lake_row(time="9999-12-31T23:59:59-01:00")
    for rows in ([earliest_row, latest_row], [earliest_row, earliest_row]):
        table = maintenance.publish_by_day(
            make_dataframe(spark, "lake_events", rows), str(tmp_path)
        )
        assert to_multiset(
            table.read()
            .filter("event_date IS NOT NULL")
            .drop("event_time", "event_date")
        ) == to_multiset(rows)


@pytest.fixture
def scattered(spark, small_dir, tmp_path):
    lake = get_or_create_lake_table(spark, str(tmp_path))
    for _ in range(2):
        lake.append(Dataset(spark, small_dir).lake.repartition(16))
    return lake


def test_compaction_preserves_rows_and_is_idempotent(scattered):
    expected_rows = to_multiset(scattered.read())
    assert compact(scattered)[:2] == (32, 1)
    compacted_state = scattered.resume()
    assert compact(scattered)[:2] == (1, 1)
    assert scattered.resume() == compacted_state
    assert to_multiset(scattered.read()) == expected_rows


def test_compaction_uses_target_file_size_and_skips_large_files(spark, scattered):
    result = compact(scattered, target_file_bytes=50_000)
    assert result.files_after == -(-result.bytes_before // 50_000)
    large_files = set(scattered.read().inputFiles())
    for _ in range(2):
        scattered.append(make_dataframe(spark, "lake_events", MULTI_DAY_EVENTS))
    compact(scattered, target_file_bytes=20_000)
    assert len(large_files ^ set(scattered.read().inputFiles())) == 1


def test_failed_compaction_leaves_table_unchanged(scattered, monkeypatch):
    initial_state = scattered.resume()
    original_read_paths = scattered.read_paths
    failing_predicate = "IF(rings_collected = 42, raise_error('lost'), true)"
    monkeypatch.setattr(
        scattered,
        "read_paths",
        lambda *args: original_read_paths(*args).filter(failing_predicate),
    )
    with pytest.raises(PySparkException):
        compact(scattered)
    assert scattered.resume() == initial_state


def test_compaction_preserves_date_partitions(spark, tmp_path):
    table = maintenance.publish_by_day(
        make_dataframe(spark, "lake_events", MULTI_DAY_EVENTS), str(tmp_path)
    )
    table.append(table.read())
    expected_rows = to_multiset(table.read())
    assert compact(table)[:2] == (6, 3)
    assert to_multiset(table.read()) == expected_rows


def test_each_request_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    requests_df = Dataset(spark, awkward_dir).requests
    paths = [str(tmp_path / "accepted"), str(tmp_path / "quarantine")]
    for _ in range(2):
        edge.quarantine_requests(requests_df, *paths, BatchMarker("nightly", 0))
    accepted_df, rejected_df = (
        Table(spark, path).read().select(*requests_df.columns) for path in paths
    )
    assert to_multiset(accepted_df) + to_multiset(rejected_df) == to_multiset(
        requests_df
    )
    assert not any(
        rules.get_rejection_reasons(row.body) for row in accepted_df.collect()
    )


def test_buffer_contains_exactly_the_accepted_entries(spark, awkward_dir, tmp_path):
    bodies_by_id = {
        row["request_id"]: row["body"]
        for row in read_rows(awkward_dir, "edge_requests")
    }
    responses = edge.enqueue_requests(
        Dataset(spark, awkward_dir).requests, str(tmp_path)
    ).collect()

    assert to_multiset(responses) == to_multiset(
        edge_queries.edge_ingest_to_buffer(spark, awkward_dir)
    )
    assert {row.request_id: row.status_code for row in responses} == {
        request_id: 400 if rules.get_rejection_reasons(body) else 202
        for request_id, body in bodies_by_id.items()
    }
    accepted_entries = [
        (row.entry_text,) for row in responses if row.status_code == 202
    ]
    assert to_multiset(read_lines(spark, str(tmp_path))) == to_multiset(
        accepted_entries
    )


def test_replaying_adjacent_offset_ranges_matches_combined_range(
    spark, awkward_dir, tmp_path
):
    log = Dataset(spark, awkward_dir).log
    start_offsets, split_offsets, end_offsets = (
        {partition: offset for partition in range(3)}
        for offset in (1_010, 1_080, 1_170)
    )
    first_rows, second_rows, combined_rows = (
        to_multiset(
            replay.replay_range(log, start, end, str(tmp_path / str(index))).read()
        )
        for index, (start, end) in enumerate(
            [
                (start_offsets, split_offsets),
                (split_offsets, end_offsets),
                (start_offsets, end_offsets),
            ]
        )
    )
    assert first_rows and second_rows and first_rows + second_rows == combined_rows


def test_wide_schema_replay_preserves_64_bit_values_and_unknown_fields(
    spark, medium_dir
):
    payloads_by_position = {
        (row["log_partition"], row["log_offset"]): (row["msg_value"] or b"").decode(
            errors="replace"
        )
        for row in read_rows(medium_dir, "event_log")
    }
    rows = log_queries.log_replay_wider_schema(spark, medium_dir).collect()

    assert to_multiset(row[:10] for row in rows) == to_multiset(
        (*position, *event)
        for position, text in payloads_by_position.items()
        if (event := rules.parse_lake_row(text, bits=64))
    )
    assert any(row.current_score and row.current_score >= 2**31 for row in rows)
    for row in rows:
        assert (rules.only_object(row.extra_json) or {}) == rules.get_unknown_fields(
            payloads_by_position[row[:2]]
        )


def test_backfill_is_idempotent(spark, tmp_path):
    lake = get_or_create_lake_table(spark, str(tmp_path))
    lake.append(make_dataframe(spark, "lake_events", [lake_row(zone=None)] * 2))
    values = [
        payload(zone=None),
        payload("bob", timestamp=None),
        payload("bob", timestamp=None),
    ]
    records_df = make_dataframe(
        spark,
        "event_log",
        [log_record(offset, value) for offset, value in enumerate(values)],
    )
    for _ in range(2):
        replay.backfill(records_df, lake)
    assert to_multiset(lake.read()) == to_multiset(
        [lake_row(zone=None)] * 2 + [lake_row("bob", None)]
    )


def test_totals_count_each_log_record_exactly_once(spark, tmp_path):
    log = FileLog(
        spark,
        append_parquet_file(
            tmp_path / "log", "event_log", [log_record(n, payload()) for n in range(3)]
        ),
    )

    def refresh_and_read_totals():
        lake_df = make_dataframe(spark, "lake_events", [lake_row()] * 2)
        table = totals.initialize_totals(lake_df, {0: 2}, str(tmp_path / "totals"))
        totals.refresh_totals(log, table)
        return to_multiset(table.read().drop("bucket"))

    assert (
        refresh_and_read_totals()
        == refresh_and_read_totals()
        == to_multiset([("ann", 3, 1, 3, 30)])
    )
    new_records = [
        log_record(7, payload()),
        log_record(0, payload("bob", ringsCollected=None), partition=1),
    ]
    append_parquet_file(tmp_path / "log", "event_log", new_records)
    assert (
        refresh_and_read_totals()
        == refresh_and_read_totals()
        == to_multiset([("ann", 4, 2, 4, 40), ("bob", 1, 1, None, 10)])
    )
