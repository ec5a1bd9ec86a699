"""Test lake parsing and edge validation against a pure Python reference implementation.

All payloads are synthetic, and many are intentionally malformed.
"""

import json
import random
from collections import Counter

import pytest

from playlake.operators import drift, parsing, validation
from playlake.schema import JSON_NAMES, LAKE_COLUMNS
from tests.support import rules
from tests.support.build import (
    make_dataframe,
    lake_row,
    log_record,
    payload,
    make_requests_df,
)
from tests.support.compare import to_multiset, get_physical_plan

VALID_PAYLOAD = payload()

NUMBERS = """0 -0 7 -1 5.0 5.50 -0.0 -2.0 1e2 1.5E1 15e-1 100e-2 0e999 1e400 1e-400 2147483647 2147483648
    -2147483648 -2147483649 9007199254740993.0 9223372036854775807 9223372036854775808
    5.000000000000000000000000000000000000000001 123456789012345678901234567890123456789012345""".split()
STRINGS = [
    '""',
    '"7"',
    '"007"',
    '"-1"',
    '"٣"',
    '" a "',
    '"null"',
    '"1.50"',
    '"{"',
    '"}"',
    '":"',
    '"[x]"',
]
STRINGS += ['"é🎈\N{LINE SEPARATOR}"']
ESCAPED_STRINGS = [r'"\"zone\":1"', r'"back\\"', r'"\u0037"', r'"\ud83c\udf88\n\/"']
OTHER_JSON_VALUES = [
    "null",
    "true",
    "false",
    "[]",
    "{}",
    "[1,2]",
    '{"act":2}',
    '{"playerId":null,"b":[{"c":"]}"}]}',
]
MALFORMED_VALUES = ["NaN", "-Infinity", "01", "1.", ".5", "+1", "'a'", "tru"]
MALFORMED_VALUES += [r'"\x"', r'"\u12"', '"a\tb"', "[1,]", ""]
FIELD_NAMES = [
    *map(json.dumps, JSON_NAMES),
    r'"z\u006fne"',
    '"Zone"',
    '"a.b"',
    '""',
    '"_error"',
    r'"q\"[]"',
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"a"',
    "[]",
    "{}",
    "{",
    "ping",
    "{playerId:1}",
]
EDGE_CASE_PAYLOADS += [
    "\N{ZERO WIDTH NO-BREAK SPACE}" + VALID_PAYLOAD,
    f"[{VALID_PAYLOAD}]",
]
PAYLOAD_SUFFIXES = [
    "\n",
    " ok",
    ",",
    "}",
    "]",
    "{}",
    " }",
    VALID_PAYLOAD,
    "\N{NO-BREAK SPACE}",
    "\f",
]


def random_payload(rng: random.Random) -> str:
    values = NUMBERS + STRINGS + ESCAPED_STRINGS + OTHER_JSON_VALUES
    members = [
        tuple(map(json.dumps, item))
        for item in json.loads(VALID_PAYLOAD).items()
        if rng.random() < 0.95
    ]
    for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
        value = rng.choice(MALFORMED_VALUES if rng.random() < 0.05 else values)
        members.insert(
            rng.choice([0, len(members), len(members)]),
            (rng.choice(FIELD_NAMES), value),
        )
    whitespace = rng.choice(["", "", " ", "\r\n\t"])
    members_json = ",".join(
        f"{whitespace}{name}{whitespace}:{whitespace}{value}" for name, value in members
    )
    text = whitespace + "{" + members_json + whitespace + "}"
    if rng.random() < 0.05:
        return text[: rng.randrange(len(text))]
    return text + rng.choice(PAYLOAD_SUFFIXES) if rng.random() < 0.1 else text


@pytest.fixture(scope="module")
def bodies() -> list[str | None]:
    rng = random.Random(7)
    values = NUMBERS + STRINGS + ESCAPED_STRINGS + OTHER_JSON_VALUES + MALFORMED_VALUES
    single_field_mutations = [
        f"{VALID_PAYLOAD[:-1]},{name}:{value}}}"
        for name in FIELD_NAMES
        for value in values
    ]
    keys_as_values = [payload(name, zone=":", character=",") for name in JSON_NAMES]
    return [
        *EDGE_CASE_PAYLOADS,
        *keys_as_values,
        *single_field_mutations,
        *(random_payload(rng) for _ in range(6_000)),
    ]


@pytest.fixture(scope="module")
def requests(spark, bodies):
    return make_requests_df(spark, bodies)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (VALID_PAYLOAD, lake_row()),
        (payload(extra={"deep": [1]}), lake_row()),
        (VALID_PAYLOAD + " trailing", lake_row()),
        (payload(""), lake_row("")),
        (payload(123), lake_row("123")),
        (payload({"a": 1}), lake_row('{"a":1}')),
        (payload(timestamp="soon"), lake_row(time="soon")),
        (payload(ringsCollected="7"), lake_row(rings=None)),
        (payload(ringsCollected=5.0), lake_row(rings=None)),
        (payload(ringsCollected=-1), lake_row(rings=-1)),
        (payload(currentScore=3_000_000_000), lake_row(score=None)),
        (VALID_PAYLOAD[:-1] + ',"zone":"Cave"}', lake_row(zone="Cave")),
        (VALID_PAYLOAD[:-1] + ',"ringsCollected":"1"}', lake_row(rings=None)),
        (payload(ringsCollected="7")[:-1], None),
        (payload(None), None),
        (VALID_PAYLOAD.replace("playerId", "PLAYERID"), None),
        (f"[{VALID_PAYLOAD}]", None),
    ],
)
def test_parse_examples(spark, text, expected):
    events = parsing.parse_events(make_requests_df(spark, [text]), "body")
    assert to_multiset(events) == to_multiset([expected] if expected else [])
    assert rules.parse_lake_row(text) == expected


def test_parsed_events_match_reference(requests, bodies):
    events = parsing.parse_events(requests, "body", ["request_id"])
    parsed = {bodies[row[0]]: row[1:] for row in events.collect()}
    assert parsed == {
        body: rules.parse_lake_row(body)
        for body in bodies
        if rules.parse_lake_row(body)
    }


def test_parse_errors_match_reference(requests, bodies):
    reasons = dict(
        parsing.parse_with_errors(requests, "body").select("body", "reason").collect()
    )
    assert reasons == {body: rules.get_parse_error(body) for body in bodies}


def test_wide_parse_preserves_large_counters_and_unknown_fields(requests, bodies):
    rows = parsing.parse_wide_events(requests, "body", ["body"]).collect()
    assert len(rows) == sum(rules.parse_lake_row(body) is not None for body in bodies)
    for body, *columns, extra_count, extra_json in rows:
        unknown_fields = rules.get_unknown_fields(body)
        assert tuple(columns) == rules.parse_lake_row(body, bits=64), body
        assert (extra_count, rules.only_object(extra_json)) == (
            len(unknown_fields),
            unknown_fields or None,
        ), body


def test_rejection_reasons_match_reference(requests, bodies):
    reasons = dict(
        validation.validate_requests(requests).select("body", "reasons").collect()
    )
    assert reasons == {body: rules.get_rejection_reasons(body) for body in bodies}
    assert len(set(reasons.values())) > 30


def test_accepted_entry_is_equivalent_single_line_json(requests):
    for row in validation.with_entries(requests).collect():
        if rules.get_rejection_reasons(row.body):
            assert (row.status_code, row.entry_text) == (400, None), row.body
            continue
        event = rules.only_object(row.body)
        assert (row.status_code, row.player_id) == (202, event["playerId"]), row.body
        assert rules.only_object(row.entry_text) == event, row.body
        assert not {"\r", "\n"} & set(row.entry_text)
        assert len(json.loads(row.entry_text, object_pairs_hook=list)) == len(
            event
        ), row.body
        counters = (event.get("ringsCollected"), event.get("currentScore"))
        expected_counters = tuple(
            None if n is None or n >= 2**31 else n for n in counters
        )
        assert rules.parse_lake_row(row.entry_text)[5:7] == expected_counters


def test_coercion_matches_reference(requests, bodies):
    coerced = {
        bodies[row[0]]: row[1:]
        for row in validation.coerce_requests(requests).collect()
    }
    assert coerced == {
        body: rules.parse_coerced_row(body)
        for body in bodies
        if rules.parse_coerced_row(body)
    }


def test_coerced_entry_passes_strict_validation(requests):
    for row in validation.with_entries(requests, coerce=True).collect():
        expected = rules.parse_coerced_row(row.body)
        assert row.status_code == (202 if expected else 400), row.body
        if expected:
            assert rules.get_rejection_reasons(row.entry_text) is None, row.body
            assert (row.player_id, rules.parse_coerced_row(row.entry_text)) == (
                expected[0],
                expected,
            ), row.body
            assert rules.get_unknown_fields(row.entry_text) == rules.get_unknown_fields(
                row.body
            ), row.body


def test_unknown_fields_of_any_depth_length_and_precision_are_preserved(spark):
    unknown_fields = [
        f'"deep":{"[" * 1_200}1{"]" * 1_200}',
        '"deeper":' + '{"a":' * 20_000 + '"]"' + "}" * 20_000,
        f'"{"n" * 60_000}":1',
        f'"inner":{{"{"n" * 60_000}":[]}}',
        '"exact":{"p":0.1234567890123456789012,"q":[1e400,-0.0,1.50,null,"1:"]}',
        f'"long":{"9" * 1_500}',
    ]
    bodies = [
        f"{body[:-1]},{member}}}"
        for member in unknown_fields
        for body in (VALID_PAYLOAD, payload(ringsCollected=1.0))
    ]
    requests = make_requests_df(spark, bodies)
    entries = validation.extract_accepted_entries(requests)
    lines = parsing.with_event_fields(entries.select("entry_text"), "entry_text", [])
    assert to_multiset(lines) == to_multiset(
        [(9, f"{VALID_PAYLOAD[:-1]},{member}}}") for member in unknown_fields] * 2
    )
    assert to_multiset(parsing.parse_events(requests, "body")) == to_multiset(
        [lake_row(), lake_row(rings=None)] * len(unknown_fields)
    )
    wide_df = parsing.parse_wide_events(requests, "body").select("extra_json")
    assert to_multiset(wide_df) == to_multiset(
        [(f"{{{member}}}",) for member in unknown_fields] * 2
    )


def test_object_in_string_field_preserves_numeric_precision(spark):
    zone = '{"p":0.1234567890123456789012,"q":1e400}'
    events = parsing.parse_events(
        make_requests_df(spark, [VALID_PAYLOAD.replace('"Hill"', zone)]), "body"
    )
    assert to_multiset(events) == to_multiset([lake_row(zone=zone)])


def test_trailing_text_is_detected_in_payload_with_very_long_number(spark):
    body = VALID_PAYLOAD.replace(":10,", f":{'9' * 1_500},")
    validated_df = validation.validate_requests(
        make_requests_df(spark, [body, body + " junk", body + "}"])
    )
    assert to_multiset(validated_df.select("request_id", "reasons")) == to_multiset(
        [(0, None), (1, "not_object"), (2, "not_object")]
    )


def test_field_profile_matches_reference(requests, bodies):
    objects = filter(None, map(rules.only_object, bodies))
    expected = Counter(
        (name, rules.json_type(value)) for obj in objects for name, value in obj.items()
    )
    assert {
        row[:2]: row.request_count
        for row in drift.profile_payload_fields(requests).collect()
    } == expected


def test_large_and_deeply_nested_payloads_are_fully_parsed(spark):
    trace = 'at "line"\n' * 50_000
    nested_json = '{"a":1,"a":' * 200 + "1" + "}" * 200
    body = payload(zone="z" * 100_000, trace=trace)[:-1]
    body += f', "deep": {nested_json}, "currentScore": {"9" * 3_000}}}'
    validated_df = validation.with_entries(
        make_requests_df(spark, [body, body[:300_000]])
    )
    complete_row, truncated_row = validated_df.orderBy("request_id").collect()
    assert rules.only_object(complete_row.entry_text) == rules.only_object(body)
    assert truncated_row.status_code == 400
    events = parsing.parse_events(make_requests_df(spark, [body]), "body")
    assert to_multiset(events) == to_multiset(
        [lake_row(zone="z" * 100_000, score=None)]
    )


def test_key_deduplication_preserves_field_order_in_wide_payload(spark):
    body = payload(**{f"field{i}": i for i in range(100_000)})[:-1] + ',"zone":"Cave"}'
    entry = validation.with_entries(make_requests_df(spark, [body])).first().entry_text
    assert entry == body.replace('"zone":"Hill",', "")


def test_invalid_utf8_is_replaced_or_dropped(spark):
    invalid_utf8 = payload(zone="H?ll").encode().replace(b"?", b"\xff")
    values = [invalid_utf8, b" " + invalid_utf8, b"\x93\xff\x00"]
    records = make_dataframe(
        spark,
        "event_log",
        [log_record(offset, value) for offset, value in enumerate(values)],
    )
    assert to_multiset(parsing.parse_events(records)) == to_multiset(
        [lake_row(zone="H\N{REPLACEMENT CHARACTER}ll")] * 2
    )


def test_json_export_round_trips(spark):
    rows = [
        lake_row(),
        lake_row("", None, character=None, rings=None),
        lake_row('"\\\n\x00🎈\N{LINE SEPARATOR}', zone='{"act":2}'),
    ]
    lines = parsing.to_json_lines(make_dataframe(spark, "lake_events", rows))
    assert (VALID_PAYLOAD,) in to_multiset(lines)
    assert to_multiset(parsing.parse_events(lines, "line_text")) == to_multiset(rows)


def test_filter_on_parsed_columns_does_not_reparse_json(spark, small_dir):
    events = parsing.parse_events(spark.read.parquet(f"{small_dir}/event_log.parquet"))
    filtered_df = events.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in LAKE_COLUMNS)
    )
    assert (
        get_physical_plan(filtered_df).count("from_json(")
        == get_physical_plan(events).count("from_json(")
        == 2
    )
    entries = validation.extract_accepted_entries(
        spark.read.parquet(f"{small_dir}/edge_requests.parquet")
    )
    assert get_physical_plan(entries).count(r'\A\{"playerId"') == 1
