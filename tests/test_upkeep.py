"""Tests that lake maintenance jobs keep the current rows visible to other engines, even after failures."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from playlake.jobs import catch_up, maintenance, reporting, retention
from playlake.jobs.compaction import compact, summarize_date_partitions
from playlake.operators.reports import build_standard_report
from playlake.sources.lake import read_lake
from playlake.sources.table import Table
from playlake.streaming import ingest
from tests.support.build import append_parquet_file, make_dataframe, lake_row, payload
from tests.support.compare import (
    read_with_spark_and_duckdb,
    to_multiset,
    get_physical_plan,
)

SECONDS_PER_DAY = 86_400
THURSDAY, FRIDAY, SATURDAY = (date(2026, 3, day) for day in (5, 6, 7))
EVENTS = [
    lake_row(),
    lake_row(),
    lake_row("bob", SECONDS_PER_DAY, score=7),
    lake_row("cy", "no clock"),
]


def read_daily_totals(spark, reports_path: str) -> dict:
    report_rows = read_with_spark_and_duckdb(
        spark, reports_path, "event_date", "report_section", "place", "amount"
    )
    assert set(report_rows.values()) == {1}
    return {
        event_date: amount
        for event_date, section, _, amount in report_rows
        if section == "total_events"
    }


def run_with_injected_failure(
    monkeypatch, target: object, attr_name: str, job: partial
) -> None:
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(target, attr_name, lambda *args, **kwargs: 1 / 0)
        job()


def test_single_day_and_full_reruns_overwrite_stored_reports(spark, site):
    reporting.store_daily_reports(
        make_dataframe(spark, "lake_events", EVENTS), site / "reports"
    )
    reporting.store_daily_reports(
        make_dataframe(spark, "lake_events", EVENTS * 5), site / "reports", FRIDAY
    )
    assert read_daily_totals(spark, site / "reports") == {
        THURSDAY: 2,
        FRIDAY: 5,
        None: 1,
    }
    reporting.store_daily_reports(
        make_dataframe(spark, "lake_events", EVENTS[:1]), site / "reports"
    )
    assert read_daily_totals(spark, site / "reports") == {THURSDAY: 1}


def test_compacts_plain_parquet_directory_in_place(spark, tmp_path):
    for row in EVENTS:
        path = append_parquet_file(tmp_path / "lake", "lake_events", [row])
    assert compact(Table(spark, path))[:2] == (4, 1)
    assert read_with_spark_and_duckdb(spark, path) == to_multiset(EVENTS)


def test_plain_parquet_compaction_preserves_partitions_and_evolved_schema(spark, site):
    base_df = spark.range(0, 4, 1, 2).selectExpr(
        "id", "if(id % 2 = 0, '01', 'a b+c/d') AS area"
    )
    for batch_df in (base_df, base_df.selectExpr("*", "7 AS level")):
        batch_df.write.parquet(site / "plain", mode="append", partitionBy="area")
        assert compact(Table(spark, site / "plain")).files_after == 2
    expected = [(*row, level) for row in base_df.collect() for level in (None, 7)]
    assert to_multiset(
        spark.read.parquet(site / "plain").select("id", "area", "level")
    ) == to_multiset(expected)


def test_compaction_rejects_directory_with_spark_metadata_log(spark, tmp_path):
    path = append_parquet_file(tmp_path / "lake", "lake_events", EVENTS)
    Path(path, "_spark_metadata").mkdir()
    with pytest.raises(FileExistsError, match="own list of files"):
        compact(Table(spark, path))


def test_streaming_writer_partitions_by_date_and_compacts_small_files(spark, site):
    for batch_count in range(1, 8):
        site.append(
            payload(),
            payload("bob", SECONDS_PER_DAY),
            payload("cy", timestamp="no clock"),
        )
        site.consume(ingest.start_lake_writer, "lake", by_day=True, compact_every=3)
        assert len(list(site.folder.glob("lake/*/*.parquet"))) <= 3 * 3
        event_dates = read_with_spark_and_duckdb(spark, site / "lake", "event_date")
        assert event_dates == to_multiset(
            [(THURSDAY,), (FRIDAY,), (None,)] * batch_count
        )

    friday_df = reporting.filter_events_by_date(read_lake(spark, site / "lake"), FRIDAY)
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(friday_df)
    summary_df = summarize_date_partitions(Table(spark, site / "lake")).select(
        "event_date", "event_count", "file_count"
    )
    assert to_multiset(summary_df) == to_multiset(
        (event_date, 7, 2) for event_date in (THURSDAY, FRIDAY, None)
    )


def test_incremental_refresh_recomputes_only_changed_days_after_failure(
    spark, site, monkeypatch
):
    lake = maintenance.bootstrap_lake(
        make_dataframe(spark, "lake_events", EVENTS), site / "lake", by_day=True
    )
    reporting.store_daily_reports(lake.read(), site / "reports")
    unaffected_files = sorted(site.folder.glob(f"*/event_date={THURSDAY}/*"))
    site.append(
        payload("already in the lake"),
        payload("bob", SECONDS_PER_DAY),
        payload("dee", timestamp=None),
    )
    refresh = partial(
        catch_up.refresh_changed_days, site.log, {0: 1}, site / "lake", site / "reports"
    )

    run_with_injected_failure(monkeypatch, catch_up, "restate_days", refresh)
    refresh()
    refresh()
    assert read_with_spark_and_duckdb(
        spark, site / "lake", "event_date"
    ) == to_multiset([(THURSDAY,), (FRIDAY,), (None,)] * 2)
    assert read_daily_totals(spark, site / "reports") == {
        THURSDAY: 2,
        FRIDAY: 2,
        None: 2,
    }
    assert sorted(site.folder.glob(f"*/event_date={THURSDAY}/*")) == unaffected_files


@pytest.mark.parametrize("by_day", [False, True])
def test_expired_events_are_counted_once_after_failures_and_later_cutoffs(
    spark, site, monkeypatch, by_day
):
    events_df = make_dataframe(spark, "lake_events", EVENTS)
    maintenance.bootstrap_lake(events_df, site / "lake", by_day)
    expire = partial(retention.expire_events, spark, site / "lake", site / "totals")
    expected_report = to_multiset(build_standard_report(events_df))

    def get_expired_and_retained_counts() -> tuple:
        report_rows = retention.all_time_report(
            spark, site / "lake", site / "totals"
        ).collect()
        assert to_multiset(row[:4] for row in report_rows) == expected_report
        return next(
            row[4:] for row in report_rows if row.report_section == "total_events"
        )

    expire(FRIDAY)
    run_with_injected_failure(
        monkeypatch,
        Table,
        "parts_of" if by_day else "replace",
        partial(expire, SATURDAY),
    )
    assert get_expired_and_retained_counts() == (2, 2)
    expire(SATURDAY)
    expire(SATURDAY)
    assert get_expired_and_retained_counts() == (3, 1)
    assert read_with_spark_and_duckdb(spark, site / "lake", "player_id") == to_multiset(
        [("cy",)]
    )
