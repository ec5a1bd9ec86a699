"""Test event recovery from malformed archive lines. The malformed lines here are synthetic."""

import json
import re

import pytest

from playlake.operators.archive_health import (
    find_malformed_lines,
    recover_embedded_events,
)
from playlake.plans.edge import queries
from tests.support import rules
from tests.support.build import make_dataframe, lake_row, payload, read_rows
from tests.support.compare import to_multiset

LOOKALIKE_EVENT = {"playerId": "c", "eventType": "GAME_OVER"}


@pytest.mark.parametrize(
    ("line", "reason", "salvaged"),
    [
        (payload("a"), None, ""),
        (payload("a", friend=LOOKALIKE_EVENT), None, ""),
        ("", "not_object", ""),
        (payload("a")[:50], "not_object", ""),
        (payload("a")[:50] + payload("b"), "not_object", "b"),
        ("{" + payload("b"), "not_object", "b"),
        (payload("a") + payload("b") + payload("c"), "trailing_text", "bc"),
        (payload("a") + payload("b")[:50], "trailing_text", ""),
        (
            payload("a")[:50]
            + json.dumps(dict(reversed(json.loads(payload("b")).items()))),
            "not_object",
            "b",
        ),
        (payload("a")[:50] + payload("b", friend=LOOKALIKE_EVENT), "not_object", "b"),
        (payload("a", friend=LOOKALIKE_EVENT)[:-1], "not_object", ""),
        (
            payload("a", friends=[LOOKALIKE_EVENT, json.loads(payload("b"))])[:-1],
            "not_object",
            "",
        ),
        (payload("a", friend=json.loads(payload("b")), more=1)[:-3], "not_object", ""),
        ('{"playerId":' + payload("b") + payload("c"), "not_object", "bc"),
    ],
)
def test_recovers_only_events_missed_by_loader(spark, line, reason, salvaged):
    lines_df = make_dataframe(spark, "archive_lines", [(7, line)])
    assert to_multiset(find_malformed_lines(lines_df)) == to_multiset(
        [(7, reason, line)] if reason else []
    )
    assert to_multiset(recover_embedded_events(lines_df)) == to_multiset(
        (7, *lake_row(player)) for player in salvaged
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_recovery_matches_brute_force_parsing_at_each_brace(spark, request, data):
    data_dir = request.getfixturevalue(data)
    malformed_rows = [
        row
        for row in read_rows(data_dir, "archive_lines")
        if not rules.only_object(row["line_text"])
    ]
    expected = [
        (row["line_id"], *event)
        for row in malformed_rows
        for brace in re.finditer("(?!^){", row["line_text"])
        if row["line_text"][: brace.start()].strip()
        and (event := rules.parse_lake_row(row["line_text"][brace.start() :]))
    ]
    assert expected
    assert to_multiset(queries.archive_salvage(spark, data_dir)) == to_multiset(
        expected
    )
