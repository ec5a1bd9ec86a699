"""Boundary tests for the gameplay operators, using examples small enough to verify by hand."""

import pytest

from playlake.operators import engagement, peaks, scores, sessions, zones
from playlake.schema import BOSS_BATTLE, GAME_OVER, GAME_START, RING_COLLECTION
from tests.support.build import NOON, at, make_dataframe, lake_row
from tests.support.compare import to_multiset

EVENT_TYPES_BY_CODE = {
    "S": GAME_START,
    "R": RING_COLLECTION,
    "B": BOSS_BATTLE,
    "O": GAME_OVER,
}
MAX_RINGS = 2**31 - 1


@pytest.fixture
def lake(spark):
    return lambda rows: make_dataframe(spark, "lake_events", list(rows))


def parse_event_sequence(sequence: str) -> list[tuple]:
    """Parse text like ``"S0 R2"`` into lake rows. Each token is an event type code followed by seconds from noon."""
    return [
        lake_row(time=float(token[1:]), kind=EVENT_TYPES_BY_CODE[token[0]])
        for token in sequence.split()
    ]


def test_running_score_includes_duplicates_without_int32_overflow(lake):
    rows = [lake_row(time=0, rings=MAX_RINGS)] * 2 + [
        lake_row(time=1, rings=None),
        lake_row(time="never"),
    ]
    scores_df = scores.compute_running_scores(lake(rows)).select("running_score")
    assert to_multiset(scores_df) == to_multiset(
        [(10 * MAX_RINGS,), (20 * MAX_RINGS,), (20 * MAX_RINGS,)]
    )


def test_gap_of_exactly_30_minutes_continues_session(lake):
    sessions_df = sessions.sessionize_events(
        lake(lake_row(time=time) for time in (0, 1_800, 3_600.001))
    )
    assert to_multiset(
        sessions_df.select("session_no", "started_at", "ended_at")
    ) == to_multiset([(1, at(0), at(1_800)), (2, at(3_600.001), at(3_600.001))])


def test_game_run_ends_at_game_over_or_next_start(lake):
    runs_df = sessions.build_game_runs(
        lake(parse_event_sequence("R0 S1 B2 B2 S3 O4 R5 O6 S7"))
    )
    assert to_multiset(
        runs_df.select("run_no", "finished", "event_count", "boss_battles")
    ) == to_multiset([(1, False, 2, 1), (2, True, 2, 0), (3, False, 1, 0)])


def test_game_runs_handle_tied_timestamps_for_shared_player_id(lake, small_slices):
    rows = [
        lake_row(time=time, kind=event_type, zone=f"zone {device}")
        for device in range(100)
        for time, event_type in [(0, GAME_START), (1, GAME_OVER)]
    ]
    runs_df = sessions.build_game_runs(lake(rows)).select(
        "run_no", "finished", "event_count"
    )
    assert to_multiset(runs_df) == to_multiset(
        [*((run_no, False, 1) for run_no in range(1, 100)), (100, True, 2)]
    )


@pytest.mark.parametrize(
    ("steps", "stages"),
    [
        ("S0 R1 B2 O3", 4),
        ("O0 B1 R2 S3 B4 R400 O401 B4000 O9000", 4),
        ("S0 R0 B1 O2", 1),
        ("S0 B1 R2 O3", 2),
        ("S0 R1 B43199.999 O43200", 3),
    ],
)
def test_funnel_requires_strictly_ordered_stages_on_same_day(lake, steps, stages):
    expected_counts = [int(stage < stages) for stage in range(4)]
    assert to_multiset(
        engagement.gameplay_funnel(lake(parse_event_sequence(steps)))
    ) == to_multiset([(NOON.date(), *expected_counts)])


def test_reentering_zone_starts_new_stay(lake):
    visited_zones = ["Hill", "Hill", None, "Cave", "Hill"]
    stays_df = zones.build_zone_stays(
        lake(lake_row(time=time, zone=zone) for time, zone in enumerate(visited_zones))
    )
    assert to_multiset(
        stays_df.select("stay_no", "zone_name", "entered_at", "left_at", "event_count")
    ) == to_multiset(
        [
            (1, "Hill", at(0), at(3), 2),
            (2, "Cave", at(3), at(4), 1),
            (3, "Hill", at(4), None, 1),
        ]
    )


@pytest.mark.parametrize(("later", "together"), [(29.999, 2), (30, 1)])
def test_sliding_window_spans_hour_boundary_and_excludes_lower_bound(
    lake, later, together
):
    concurrency_df = peaks.compute_peak_concurrency(
        lake([lake_row("ann", -30), lake_row("bob", later)])
    )
    activity_df = peaks.compute_player_peak_activity(
        lake([lake_row("ann", -30), lake_row("ann", later)])
    )
    assert (
        concurrency_df.first().peak_players
        == activity_df.first().peak_events
        == together
    )


@pytest.mark.parametrize("copies", [2, 200])
def test_peaks_include_duplicates_and_nulls_with_and_without_skew(
    lake, small_slices, copies
):
    rows = [
        *[lake_row("ann", -1, rings=MAX_RINGS), lake_row(None, 5, rings=None)] * copies,
        lake_row("ann", 10, rings=-3),
        lake_row("ann", "never"),
        lake_row("", 0, rings=7),
        lake_row("", 0, rings=-9),
        lake_row("bob", None),
    ]
    assert to_multiset(peaks.compute_player_peak_activity(lake(rows))) == to_multiset(
        [
            ("ann", copies + 1, at(10), copies * MAX_RINGS),
            (None, copies, at(5), 0),
            ("", 2, at(0), -2),
        ]
    )
