"""Test live tables with late events, out-of-order events and extreme clock skew."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playlake.functions import clock
from playlake.operators.reconciliation import (
    DELIVERY_TIMEOUT_SECONDS,
    build_delivery_observations,
)
from playlake.sources.dataset import Dataset
from playlake.sources.log import FileLog
from playlake.sources.table import Table, get_or_create_table
from playlake.streaming import delivery, ingest, lookback
from playlake.streaming.players import start_score_alerts
from playlake.streaming.report import start_live_report
from playlake.streaming.runner import run_available_now
from playlake.streaming.sessions import start_player_sessions
from tests.support.build import (
    at,
    append_parquet_file,
    make_dataframe,
    log_record,
    payload,
    make_requests_df,
    write_dataset,
)
from tests.support.compare import to_multiset, get_physical_plan


def test_late_event_merges_two_sessions_across_midnight(spark, site):
    midnight = 12 * 3_600
    for times in ([-1_800, 1_800], [0], [3_600], [-3_600.001]):
        site.append(*(payload(time=midnight + time) for time in times))
        site.consume(start_player_sessions, "sessions")
    sessions = (
        Table(spark, site / "sessions")
        .read()
        .select("started_at", "ended_at", "event_count")
    )
    isolated_event_time = at(midnight - 3_600.001)
    assert to_multiset(sessions) == to_multiset(
        [
            (isolated_event_time, isolated_event_time, 1),
            (at(midnight - 1_800), at(midnight + 3_600), 4),
        ]
    )


def test_inactive_player_enters_leaderboard_when_leader_score_drops(spark, site):
    def ingest_and_get_leaders(scores: dict[str, int]) -> str:
        site.append(
            *(payload(player, currentScore=score) for player, score in scores.items())
        )
        site.consume(start_live_report, "report", "amounts")
        top_players = (
            Table(spark, site / "report")
            .read()
            .filter("report_section = 'top_players'")
        )
        return "".join(row.group_name for row in top_players.orderBy("place").collect())

    assert (
        ingest_and_get_leaders(
            {player: 100 - rank for rank, player in enumerate("abcdefghijkl")}
        )
        == "abcdefghij"
    )
    assert ingest_and_get_leaders({"l": 50}) == "labcdefghi"
    assert ingest_and_get_leaders({"a": -90, "b": -90}) == "lcdefghijk"


def test_lookback_reads_only_partitions_and_hours_in_window(spark, site):
    hourly_df = spark.range(0, 96).selectExpr(
        "timestamp_seconds(id * 3600 + 1800) AS time", "id AS hour"
    )
    history_df = hourly_df.withColumn("day", clock.utc_date("time"))
    table = get_or_create_table(history_df, site / "history", partition_by="day")
    table.append(history_df)
    # One timestamp falls just after the start of day two; the rest are spread over centuries.
    batch_df = spark.range(-200, 200).selectExpr(
        "timestamp_seconds(86460 + id * 99999999) AS time"
    )
    lookback_df = lookback.read_rows_in_window(
        table, batch_df, "time", before=600, after=3_600
    )
    assert sorted(row.hour for row in lookback_df.collect()) == [23, 24, 25]
    assert len(lookback_df.inputFiles()) == 2


def test_lookback_on_empty_table_does_not_evaluate_batch(spark, site):
    table = Table(spark, site / "history").create(
        "time TIMESTAMP, day DATE", partition_by="day"
    )
    batch_df = spark.range(1).selectExpr(
        "CAST(raise_error('the batch was computed') AS TIMESTAMP) AS time"
    )
    lookback_df = lookback.read_rows_in_window(
        table, batch_df, "time", before=60, after=60
    )
    assert "Exchange" not in get_physical_plan(lookback_df)
    assert (lookback_df.dtypes, lookback_df.collect()) == (table.read().dtypes, [])


@pytest.mark.parametrize(("logged", "passes"), [(30, 1), (3 * clock.DAY, 0)])
def test_delivery_batch_scans_history_once_and_only_if_window_overlaps(
    spark, site, logged, passes
):
    def make_observations(bodies, records):
        observations = build_delivery_observations(
            make_requests_df(spark, bodies), make_dataframe(spark, "event_log", records)
        )
        return observations.withColumn("seen_date", clock.utc_date("seen_at"))

    history_df = make_observations([payload()], [])
    batch_df = make_observations([], [log_record(0, payload(), time=logged)])
    history_table = get_or_create_table(
        history_df, site / "history", partition_by="seen_date"
    )
    history_table.append(history_df)
    affected_df = delivery._find_affected_observations(
        history_table, batch_df, DELIVERY_TIMEOUT_SECONDS
    )
    plan = get_physical_plan(affected_df)
    assert (
        plan.count("FileScan")
        == plan.count("Exchange hashpartitioning(player_id")
        == passes
    )
    assert affected_df.count() == passes


def test_later_batches_update_only_affected_matches_despite_duplicates_and_nulls(
    spark, site
):
    dataset = Dataset(spark, str(site.folder))
    end_of_hour = clock.HOUR - 1

    def ingest_and_get_matches(requests, records):
        write_dataset(site.folder, {"edge_requests": requests, "event_log": records})
        paths = (site / name for name in ("verdicts", "history", "checkpoint"))
        run_available_now(
            partial(
                delivery.start_delivery_match,
                dataset.stream("edge_requests"),
                dataset.log,
                *paths,
            )
        )
        return to_multiset(
            Table(spark, site / "verdicts")
            .read()
            .select("request_id", "first_logged_at")
        )

    # The first two requests are each logged in the following hour. The lookback window for a noon
    # batch includes the second request but not its log record.
    requests = [
        (1, at(end_of_hour), payload()),
        (2, at(end_of_hour + clock.HOUR), payload()),
    ]
    records = [
        log_record(0, payload(), time=end_of_hour + 2),
        log_record(1, payload(), time=end_of_hour + clock.HOUR + 2),
    ]
    edge_case_requests = [
        *[(3, at(100), payload())] * 2,
        (4, None, payload()),
        (5, at(100), None),
    ]
    unchanged_rows = [
        (1, at(end_of_hour + 2)),
        (2, at(end_of_hour + clock.HOUR + 2)),
        (4, None),
    ]
    assert ingest_and_get_matches([], []) == to_multiset([])
    assert ingest_and_get_matches(
        requests + edge_case_requests, records
    ) == to_multiset(unchanged_rows + [(3, None)] * 2)
    late_records = [*[log_record(2, payload(), time=160)] * 2, log_record(3, None)]
    assert ingest_and_get_matches([], late_records) == to_multiset(
        unchanged_rows + [(3, at(160))] * 2
    )


def test_1970_timestamp_does_not_scan_other_session_partitions(spark, site):
    site.append(payload())
    site.consume(start_player_sessions, "sessions")
    (data_file,) = site.folder.glob("sessions/*/*.parquet")
    data_file.write_text("Made-up damage, which fails any job that reads this file.")
    site.append(payload(timestamp="1970-01-01T00:00:05Z"))
    site.consume(start_player_sessions, "sessions")
    assert Table(spark, site / "sessions").read(["ended_date=1970-01-01"]).count() == 1


def test_backlog_is_read_in_bounded_batches_and_evaluated_in_offset_order(spark, site):
    site.log = FileLog(spark, site / "log", options={"maxBytesPerTrigger": 1})
    for offset, score in [(2, 99), (0, 10), (1, 20)]:
        append_parquet_file(
            site.folder / "log",
            "event_log",
            [log_record(offset, payload(currentScore=score))],
        )
    run_available_now(
        partial(
            ingest.start_lake_writer, site.log, site / "lake", site / "lake checkpoint"
        )
    )
    site.consume(start_score_alerts, "alerts", "scores", step_events=1)
    assert (
        Table(spark, site / "lake").resume().writes
        == Table(spark, site / "scores").resume().writes
        == 3
    )
    assert to_multiset(Table(spark, site / "alerts").read()) == to_multiset(
        [(0, 2, "ann", 99, 30)]
    )


def test_alerts_fail_on_record_before_last_processed_offset(site):
    append_parquet_file(site.folder / "log", "event_log", [log_record(5, payload())])
    site.consume(start_score_alerts, "alerts", "scores")
    append_parquet_file(site.folder / "log", "event_log", [log_record(4, payload())])
    with pytest.raises(
        StreamingQueryException, match="offset 4 of partition 0 came after 5"
    ):
        site.consume(start_score_alerts, "alerts", "scores")
