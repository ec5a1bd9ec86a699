"""Test report sort order, subtotals, clock skew detection and Spark session configuration."""

import pytest
from pyspark.sql import SparkSession

from playlake.operators.delays import detect_clock_skew
from playlake.plans.reports import queries
from playlake.plans.statements import load_statement
from playlake.session import build_session
from tests.support.build import (
    make_dataframe,
    lake_row,
    log_record,
    payload,
    write_dataset,
)
from tests.support.compare import assert_matches_sql, to_multiset

SECONDS_PER_HOUR = 3_600


@pytest.mark.parametrize(
    "query",
    [
        queries.events_by_type,
        queries.events_per_zone,
        queries.rings_by_character,
        queries.top_players_by_score,
        queries.top_players_final_score,
    ],
)
def test_rows_are_sorted_by_amount_descending_with_nulls_last(spark, small_dir, query):
    amounts = [row[1] for row in query(spark, small_dir).collect()]
    non_null_amounts = [amount for amount in amounts if amount is not None]
    assert len(set(non_null_amounts)) > 1
    assert amounts[: len(non_null_amounts)] == sorted(non_null_amounts, reverse=True)


def test_subtotals_count_distinct_non_null_player_ids(spark, tmp_path):
    rows = [
        *[lake_row("ann")] * 3,
        lake_row("ann", zone="Cave", rings=-5),
        lake_row("ann", zone=None, character=None, kind=None, rings=None, score=None),
        lake_row("", zone=""),
        *[lake_row(None, zone="Void")] * 2,
    ]
    data_dir = write_dataset(tmp_path, {"lake_events": rows})
    drilldown_df = queries.report_drilldown(spark, data_dir)
    assert to_multiset(drilldown_df.filter("rolled_up = 7")) == to_multiset(
        [(7, None, None, None, 8, 2, 1, 70)]
    )
    assert_matches_sql(
        drilldown_df, data_dir, load_statement("reports/report_drilldown")
    )


def test_single_late_upload_is_not_classified_as_clock_skew(spark):
    device_and_log_times = {
        "timely": [(0, 1), (2, 3)],
        "partly late": [(0, 1), (2, 5 * SECONDS_PER_HOUR)],
        "one upload": [
            (0, 5 * SECONDS_PER_HOUR),
            (2, 5 * SECONDS_PER_HOUR),
            (4, 5 * SECONDS_PER_HOUR + 1),
        ],
        "two uploads": [
            (0, 5 * SECONDS_PER_HOUR),
            (24 * SECONDS_PER_HOUR, 26 * SECONDS_PER_HOUR),
        ],
        "slow clock": [
            (0, 5 * SECONDS_PER_HOUR),
            (24 * SECONDS_PER_HOUR, 29 * SECONDS_PER_HOUR + 2),
            (30 * SECONDS_PER_HOUR, 60 * SECONDS_PER_HOUR),
        ],
        "fast clock": [(SECONDS_PER_HOUR, 0)],
    }
    records = [
        log_record(0, payload(player, device_time), time=log_time)
        for player, times in device_and_log_times.items()
        for device_time, log_time in times
    ]
    findings = detect_clock_skew(make_dataframe(spark, "event_log", records)).select(
        "player_id", "finding"
    )
    assert dict(findings.collect()) == {
        "one upload": "undecided",
        "two uploads": "undecided",
        "slow clock": "behind",
        "fast clock": "ahead",
    }


def test_delta_connector_is_configured_only_when_enabled(monkeypatch):
    monkeypatch.setattr(
        SparkSession.Builder, "getOrCreate", lambda builder: builder._options
    )
    default_options = build_session()
    delta_options = build_session(delta=True)
    assert delta_options.items() - default_options.items() == {
        ("spark.sql.extensions", "io.delta.sql.DeltaSparkSessionExtension"),
        (
            "spark.sql.catalog.spark_catalog",
            "org.apache.spark.sql.delta.catalog.DeltaCatalog",
        ),
    }
