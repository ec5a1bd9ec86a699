"""Tests that compare sketches with exact results and models with held-out ground truth."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pytest

from playlake.jobs.reporting import store_player_sketches
from playlake.models.anomalies import compute_anomaly_scores
from playlake.models.forecast import forecast_last_day
from playlake.models.returns import predict_returns
from playlake.models.segments import segment_players
from playlake.models.steady_state import compute_zone_steady_state
from playlake.operators import sketches
from playlake.operators.event_time import filter_timestamped_events
from playlake.plans.estimates import queries
from playlake.plans.statements import with_shared_views
from playlake.schema import LAKE_COLUMNS
from playlake.sources.dataset import Dataset
from tests.support.build import at, make_dataframe, lake_row, read_rows
from tests.support.compare import to_multiset, run_duckdb_query

SECONDS_PER_DAY = 86_400


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_duckdb_query(data_dir, with_shared_views(sql))[1]


def assert_quantiles(
    values: list[int], count: int, estimates: tuple, quantiles: tuple
) -> None:
    values = sorted(values)
    assert count == len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.002 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_rolling_player_estimates_within_tolerance(spark, data_dir):
    players_by_day = dict(
        query_exact_rows(
            data_dir,
            "SELECT event_date, list(DISTINCT player_id) FROM timed_lake GROUP BY 1",
        )
    )
    rows = queries.approx_rolling_players(spark, data_dir).collect()
    assert sorted(row.event_date for row in rows) == sorted(players_by_day)
    for day, daily_estimate, weekly_estimate in rows:
        weekly_players = set().union(
            *(
                players
                for other_day, players in players_by_day.items()
                if 0 <= (day - other_day).days < 7
            )
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(players_by_day[day]), len(weekly_players)), rel=0.03
        )


def test_stored_sketches_merge_late_events_with_bounded_size(spark, tmp_path):
    for start in (0, 100_000):
        events_df = spark.range(start, start + 200_000).selectExpr(
            "string(id) AS player_id", "'2026-03-05T12:00:00Z' AS timestamp_text"
        )
        sketches_df = store_player_sketches(events_df, str(tmp_path)).read()
    assert sketches.estimate_rolling_players(
        sketches_df
    ).first().daily_players == pytest.approx(300_000, rel=0.03)
    assert all(len(row.players) < 20_000 for row in sketches_df.collect())


def test_score_quantiles_within_tolerance(spark, data_dir):
    sql = "SELECT zone_name, list(current_score) FROM lake_events WHERE current_score IS NOT NULL GROUP BY 1"
    scores_by_zone = dict(query_exact_rows(data_dir, sql))
    rows = queries.approx_score_quantiles(spark, data_dir).collect()
    assert len(rows) == len(scores_by_zone)
    for zone, count, *estimates in rows:
        assert_quantiles(scores_by_zone[zone], count, estimates, (0.5, 0.9, 0.99))


def test_score_quantiles_when_input_exceeds_sketch_capacity(spark):
    count = 2_000_003
    permuted_score_expr = f"CAST(id * 7919 % {count} AS INT) AS current_score"
    events_df = spark.range(0, count, 1, 16).selectExpr(
        "'Hill' AS zone_name", permuted_score_expr
    )
    _, score_count, *estimates = sketches.estimate_score_quantiles(events_df).first()
    assert_quantiles(list(range(count)), score_count, estimates, (0.5, 0.9, 0.99))


def test_delay_quantiles_within_tolerance(spark, data_dir):
    sql = """SELECT log_partition, CAST(logged_at AS DATE), list(delay_ms)
        FROM delayed_events WHERE delay_ms IS NOT NULL GROUP BY 1, 2"""
    delays = {
        (partition, day): values
        for partition, day, values in query_exact_rows(data_dir, sql)
    }
    rows = queries.approx_delay_quantiles(spark, data_dir).collect()
    assert len(rows) == len(delays)
    for partition, day, count, *estimates in rows:
        assert_quantiles(delays[partition, day], count, estimates, (0.5, 0.95, 0.99))


def assert_heavy_players(rows: list, exact_counts: Counter, total: int) -> None:
    reported_players = {row.player_id for row in rows}
    assert {
        player for player, count in exact_counts.items() if count >= 0.002 * total
    } <= reported_players
    for player, estimate, total_events in rows:
        assert exact_counts[player] >= 0.001 * total
        assert (estimate, total_events) == (
            pytest.approx(exact_counts[player], abs=0.001 * total),
            total,
        )


def test_heavy_hitters_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        row["player_id"] for row in read_rows(data_dir, "lake_events")
    )
    assert_heavy_players(
        queries.approx_heavy_players(spark, data_dir).collect(),
        exact_counts,
        exact_counts.total(),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    player_expr = """CASE WHEN id % 500 = 0 THEN 'just' WHEN id % 1100 = 1 THEN 'short' WHEN id % 4 = 2 THEN ''
        ELSE string(id) END"""
    events_df = spark.range(0, 1_100_000, 1, 16).selectExpr(
        f"{player_expr} AS player_id"
    )
    exact_counts = Counter({"just": 2_200, "short": 1_000, "": 275_000})
    assert_heavy_players(
        sketches.find_heavy_hitters(events_df).collect(), exact_counts, 1_100_000
    )


def compute_stationary_distribution(
    data_dir: str, damping: float
) -> dict[str, tuple[int, float]]:
    zones = [
        zone
        for (zone,) in query_exact_rows(
            data_dir, "SELECT DISTINCT zone_name FROM zone_steps"
        )
    ]
    transition_counts = np.zeros((len(zones), len(zones)))
    sql = "SELECT previous_zone, zone_name FROM zone_steps WHERE previous_zone != zone_name"
    for source, target in query_exact_rows(data_dir, sql):
        transition_counts[zones.index(source), zones.index(target)] += 1
    out_degree = transition_counts.sum(axis=1, keepdims=True)
    uniform_prob = 1 / len(zones)
    transition_matrix = np.where(
        out_degree > 0,
        damping * transition_counts / np.maximum(out_degree, 1)
        + (1 - damping) * uniform_prob,
        uniform_prob,
    )
    distribution = np.linalg.matrix_power(transition_matrix, 512)[0]
    return {
        zone: (out_degree[index, 0], distribution[index])
        for index, zone in enumerate(zones)
    }


def test_steady_state_matches_reference_distribution(spark, data_dir):
    expected = compute_stationary_distribution(data_dir, 0.85)
    actual = {
        zone: values
        for zone, *values in queries.zone_steady_state(spark, data_dir).collect()
    }
    assert actual == {
        zone: pytest.approx(values, abs=1e-11) for zone, values in expected.items()
    }


def test_steady_state_handles_dangling_node(spark):
    events_df = make_dataframe(
        spark,
        "lake_events",
        [lake_row(time=0, zone="Hill"), lake_row(time=1, zone="Pit")],
    )
    distribution = {
        zone: probability
        for zone, _, probability in compute_zone_steady_state(events_df).collect()
    }
    assert distribution == pytest.approx(
        {"Hill": 1 / 2.85, "Pit": 1.85 / 2.85}, abs=1e-12
    )


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    rows = queries.player_segments(spark, medium_dir).collect()
    features_sql = """SELECT player_id, ln(count(*)), ln(1 + count(DISTINCT zone_name)),
        coalesce(avg(rings_collected) FILTER (rings_collected BETWEEN 0 AND 99) / 25, 0)
        FROM lake_events GROUP BY 1"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        query_exact_rows(medium_dir, features_sql)
    )

    points = np.array([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    rows = [lake_row("a"), lake_row("b"), lake_row("c", zone=None, rings=None)]
    players_df = segment_players(make_dataframe(spark, "lake_events", rows))
    segment_by_player = dict(players_df.select("player_id", "segment").collect())
    assert segment_by_player["a"] == segment_by_player["b"] != segment_by_player["c"]


def test_return_predictions_meet_auc_threshold_on_holdout_week(spark, medium_dir):
    sql = """SELECT player_id, count(*) FILTER (event_date < '2026-03-19') AS events_before,
        bool_or(event_date BETWEEN '2026-03-19' AND '2026-03-25')
        FROM timed_lake GROUP BY 1 HAVING events_before > 0"""
    ground_truth = query_exact_rows(medium_dir, sql)
    rows = queries.player_return_prediction(spark, medium_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        row[:2] for row in ground_truth
    )

    probabilities = {row.player_id: row.return_probability for row in rows}
    positive_scores = np.array(
        [probabilities[player] for player, _, returned in ground_truth if returned]
    )
    negative_scores = np.array(
        [probabilities[player] for player, _, returned in ground_truth if not returned]
    )
    assert all(0 <= value <= 1 for value in probabilities.values())
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.85


def test_return_predictions_do_not_leak_future_data(spark, medium_dir):
    lake_df = Dataset(spark, medium_dir).lake
    cutoff = date(2026, 3, 19)
    history_df = (
        filter_timestamped_events(lake_df)
        .filter(f"event_date < DATE '{cutoff}'")
        .select(*LAKE_COLUMNS)
        .repartition(5)
    )
    assert sorted(predict_returns(history_df, cutoff).collect()) == sorted(
        predict_returns(lake_df, cutoff).collect()
    )


def test_return_probability_defaults_to_half_without_history(spark):
    events_df = make_dataframe(
        spark, "lake_events", [lake_row(), lake_row("never", None)]
    )
    assert to_multiset(predict_returns(events_df, date(2026, 3, 6))) == to_multiset(
        [("ann", 1, 0.5)]
    )


def test_forecast_outperforms_mean_baseline(spark, medium_dir):
    times = [row["received_at"] for row in read_rows(medium_dir, "edge_requests")]
    training_dates = [time.date() for time in times if time.date() < max(times).date()]
    forecast_rows = (
        queries.ingest_load_forecast(spark, medium_dir).orderBy("hour_start").collect()
    )
    actual_counts = Counter(
        time.hour for time in times if time.date() == max(times).date()
    )

    assert [row.actual_requests for row in forecast_rows] == [
        actual_counts[hour] for hour in range(24)
    ]
    baseline = len(training_dates) / (24 * len(set(training_dates)))
    forecast_error = sum(
        abs(row.predicted_requests - row.actual_requests) for row in forecast_rows
    )
    assert forecast_error <= 0.9 * sum(
        abs(baseline - row.actual_requests) for row in forecast_rows
    )


@pytest.mark.parametrize(
    ("earlier", "predicted"),
    [
        ([], 0),
        (
            [
                -SECONDS_PER_DAY,
                -SECONDS_PER_DAY,
                -9 * SECONDS_PER_DAY,
                -9 * SECONDS_PER_DAY,
            ],
            2,
        ),
    ],
)
def test_forecast_uses_only_prior_days(spark, earlier, predicted):
    times = [0] * 5 + earlier
    requests_df = make_dataframe(
        spark, "edge_requests", [(n, at(time), None) for n, time in enumerate(times)]
    )
    expected = [
        (at(3_600 * hour), 0, 0) if hour else (at(0), 5, predicted)
        for hour in range(-12, 12)
    ]
    assert to_multiset(forecast_last_day(requests_df)) == to_multiset(expected)


def test_injected_anomalies_rank_first(spark):
    rng = random.Random(5)

    def generate_events(
        player: str, interval_seconds: float = 2, min_rings: int = 0, bonus: int = 0
    ) -> list[tuple]:
        rows, time, score = [], 0, 0
        for _ in range(60):
            rings = rng.randint(min_rings, 99)
            time = time + interval_seconds * rng.uniform(0.8, 1.2)
            score = score + 10 * rings + bonus
            rows.append(lake_row(player, time, rings=rings, score=score))
        return rows

    normal_rows = [row for n in range(150) for row in generate_events(f"honest {n}")]
    edge_case_rows = [
        lake_row("once"),
        lake_row("mute", rings=None, score=None),
        *normal_rows[:60],
    ]
    anomalous_rows = (
        generate_events("pace", interval_seconds=0.05)
        + generate_events("rings", min_rings=97)
        + generate_events("score", bonus=5_000)
    )
    invalid_time_rows = [
        lake_row("untimed", "no clock", rings=99, score=990 * step)
        for step in range(60)
    ]
    events_df = make_dataframe(
        spark,
        "lake_events",
        normal_rows + edge_case_rows + anomalous_rows + invalid_time_rows,
    )
    ranking = compute_anomaly_scores(events_df).orderBy("anomaly_rank").collect()

    assert len(ranking) == 156
    signals = {row.player_id: row.main_signal for row in ranking[:4]}
    assert signals == {
        "pace": "pace",
        "rings": "rings",
        "score": "score",
        "untimed": "rings",
    }
    scores = [row.anomaly_score for row in ranking]
    assert scores == sorted(scores, reverse=True)


def test_anomaly_scores_are_finite_on_edge_case_data(spark, awkward_dir, small_slices):
    scores = [
        row.anomaly_score
        for row in queries.player_anomaly_scores(spark, awkward_dir).collect()
    ]
    assert scores and np.isfinite(scores).all()
