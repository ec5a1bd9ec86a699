"""Tests for device timestamp parsing against Python's datetime. Inputs are synthetic and mostly invalid by design."""

from datetime import UTC

from playlake.operators.event_time import with_event_time
from tests.support import rules
from tests.support.build import make_dataframe, lake_row
from tests.support.compare import to_multiset

PARSEABLE_TIMESTAMPS = [
    "2026-03-05T19:00:07.250Z",
    "2024-02-29T23:59:59Z",
    "2026-03-01T00:10:00.000+05:30",
    "1969-12-31T20:59:59-03:00",
    "1582-10-10T00:00:00.001Z",
]


def single_changes(text: str) -> set[str]:
    """Return variants of ``text`` with one character deleted, replaced or inserted."""
    return {
        text[:index] + character + text[index + delete_count :]
        for index in range(len(text) + 1)
        for character in ["", *"0369 -+:.TZz\n٣"]
        for delete_count in (0, 1)
    }


def test_parses_only_valid_timestamps_in_strict_format(spark):
    timestamp_texts = [
        None,
        "",
        "0000-01-01T00:00:00Z",
        *set().union(*map(single_changes, PARSEABLE_TIMESTAMPS)),
    ]
    parsed_df = with_event_time(
        make_dataframe(
            spark, "lake_events", [lake_row(time=text) for text in timestamp_texts]
        )
    )
    expected_times = {text: rules.parse_timestamp(text) for text in timestamp_texts}

    assert all(expected_times[text] for text in PARSEABLE_TIMESTAMPS)
    assert to_multiset(
        parsed_df.select("timestamp_text", "event_time", "event_date")
    ) == to_multiset(
        (text, timestamp, timestamp and timestamp.astimezone(UTC).date())
        for text, timestamp in expected_times.items()
    )
