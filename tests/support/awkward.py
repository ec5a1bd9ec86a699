"""Generate a small edge-case dataset with many ties, boundary values and malformed records.

All data, including the corrupted payloads, is synthetic.
"""

import random
import re

from playlake.schema import EVENT_TYPES, JSON_NAMES
from tests.support.build import at, lake_row, payload, format_timestamp

_UNICODE_PLAYERS = [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{BALLOON}",
    "\N{HALFWIDTH WHITE CIRCLE}",
]
_PLAYERS = ["shared"] * 6 + ["ann", "Ann", "ann ", "", *_UNICODE_PLAYERS, *"abcdef"]
_ZONES = ["Hill"] * 4 + ["Cave", "Cave", "hill", "", "null", None, "霧"]
_CHARACTERS = ["Fox"] * 3 + ["", "null", None]
_EVENT_TYPES = [*EVENT_TYPES * 3, "game_over", "PAUSE", ""]
_RINGS = [0, 1, 1, 2, 99, 100, -3, None, 2**31 - 1, -(2**31)]
_SCORES = [0, 10, 20, 30, -5, None, 2**31 - 1, -(2**31)]

# Seconds from noon, clustered around minute, session, hour, day and Unix epoch boundaries.
_MIDNIGHT = 12 * 3600
_EPOCH = -at(0).timestamp()
_BASE_TIMES = [
    0,
    0,
    1800,
    3600,
    5400,
    _MIDNIGHT,
    _MIDNIGHT,
    _MIDNIGHT + 3 * 86_400,
    _EPOCH,
]
_TIME_OFFSETS = [-60, -59.999, -0.001, 0, 0, 0.001, 2, 59.999, 60, 60.001]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "no clock",
    "2026-02-30T00:00:00.000Z",
    "2026-03-05T24:00:00Z",
    " 2026-03-05T12:00:00Z",
    "2026-03-05T12:00:00Z\n",
    "2026-03-05T12:00:00.5Z",
    "2026-03-05T12:00:00",
    "2026-03-05T12:00:00Z",
    "2026-03-05T17:30:00.000+05:30",
    "2026-03-05T16:00:00-08:00",
]
_DELAYS = [
    0,
    0,
    0.0005,
    1,
    60,
    60.000001,
    -0.000001,
    600,
    600.001,
    -600.001,
    3 * 86_400,
]
_CORRUPTIONS = [
    lambda text: None,
    lambda text: "",
    lambda text: text[:-9],
    lambda text: f"[{text}]",
    lambda text: f"{text}{text}",
    lambda text: f" {text} ",
    lambda text: text.replace('"playerId"', '"PlayerID"'),
    lambda text: text.replace('"timestamp"', '"time"'),
    lambda text: text[:-1] + ',"eventType":null}',
    lambda text: text[:-1] + ',"ringsCollected":"7"}',
    lambda text: text[:-1] + ',"ringsCollected":5.0}',
    lambda text: text[:-1] + ',"currentScore":3000000000}',
    lambda text: text[:-1] + ',"zone":{"act":2}}',
    lambda text: text[:-1] + ',"a.b":{"playerId":null},"tags":[]}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    lake_events = [_random_event(rng) for _ in range(700)]
    lake_events += (
        rng.choices(lake_events, k=60) + [lake_row("shared", 0, kind="GAME_START")] * 40
    )
    lake_events += [
        lake_row("mute", offset, character="Mole", rings=None, score=None)
        for offset in _TIME_OFFSETS
    ]
    requests = [_random_timed_payload(rng) for _ in range(400)]
    requests += rng.choices(requests, k=40) + [(0, payload("shared"))] * 30
    messages = [
        (time + rng.choice(_DELAYS), text)
        for time, text in rng.choices(requests, k=len(requests))
    ]
    return {
        "lake_events": lake_events,
        "edge_requests": [
            (3 * index, at(time), text) for index, (time, text) in enumerate(requests)
        ],
        "event_log": _generate_log_records(rng, messages),
        "consumer_offsets": [
            ("lake_writer", 1, 0, 1020, at(0)),
            ("lake_writer", 2, 0, 1150, at(1)),
            ("lake_writer", 3, 0, 1190, None),
            ("lake_writer", 1, 1, 900, at(0)),
            ("lake_writer", 2, 1, 1100, at(1)),
            ("lake_writer", 3, 2, 1100, None),
            ("behind", 1, 0, 10, at(0)),
            ("ahead", 1, 1, 99_999, at(0)),
            ("ahead", 1, 7, 5, at(0)),
            ("it's new", 1, 0, 1000, None),
        ],
        "buffer_entries": [
            (index, at(time), text or "raw\r\nbreak\N{LINE SEPARATOR}")
            for index, (time, text) in enumerate(requests)
        ],
        "archive_lines": [
            (2 * index, text or "") for index, (_, text) in enumerate(requests)
        ],
    }


def _random_time(rng: random.Random) -> float:
    return rng.choice(_BASE_TIMES) + rng.choice(_TIME_OFFSETS)


def _random_event(rng: random.Random, time: float | None = None) -> tuple:
    if rng.random() < 0.1:
        timestamp = rng.choice(_EDGE_CASE_TIMESTAMPS)
    else:
        timestamp = format_timestamp(_random_time(rng) if time is None else time)
    return lake_row(
        rng.choice(_PLAYERS),
        timestamp,
        character=rng.choice(_CHARACTERS),
        zone=rng.choice(_ZONES),
        rings=rng.choice(_RINGS),
        score=rng.choice(_SCORES),
        kind=rng.choice(_EVENT_TYPES),
    )


def _random_timed_payload(rng: random.Random) -> tuple[float, str | None]:
    time = _random_time(rng)
    text = payload(**dict(zip(JSON_NAMES, _random_event(rng, time), strict=True)))
    text = re.sub(r'"\w+":null,', "", text) if rng.random() < 0.8 else text
    return time, rng.choice(_CORRUPTIONS)(text) if rng.random() < 0.2 else text


def _generate_log_records(
    rng: random.Random, messages: list[tuple[float, str | None]]
) -> list[tuple]:
    offsets = [1000, 1000, 1000]
    records = [(999, 0, "game-events", at(0), b"\xff", b"\x93\xff\x00")]
    for time, text in messages:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 9])
        key = rng.choice([b"shared", b"shared", b"ann", b"", b"\x80", None])
        value = None if text is None else text.encode()
        records.append(
            (offsets[partition], partition, "game-events", at(time), key, value)
        )
    return records
