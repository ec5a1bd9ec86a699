"""Row-by-row reference implementation of the parsing and validation rules, using Python's ``json`` module."""

import json
import re
from datetime import datetime
from decimal import Decimal

from playlake.schema import FIELDS, JSON_NAMES, REQUIRED_AT_EDGE


class JsonNumber(Decimal):
    """A JSON number that compares by value and preserves its original literal."""

    def __init__(self, literal: str) -> None:
        self.spelling = literal


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_reject_json_constant
)


def parse_first_object(text: str | None) -> dict | None:
    try:
        value = _DECODER.raw_decode((text or "").lstrip(" \t\r\n"))[0]
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def only_object(text: str | None) -> dict | None:
    try:
        value = _DECODER.decode(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(value: object) -> str:
    type_names = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return "null" if value is None else type_names[type(value)]


def as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, JsonNumber):
        return value.spelling
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=int)


def parse_integer_literal(value: object, bits: int) -> int | None:
    is_literal = isinstance(value, JsonNumber) and re.fullmatch(
        r"-?\d+", value.spelling
    )
    return (
        int(value)
        if is_literal and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def get_parse_error(text: str | None) -> str | None:
    if text is None:
        return "no_value"
    event = parse_first_object(text)
    if event is None:
        return "not_object"
    if event.get("playerId") is None:
        return "no_player_id"
    if event.get("eventType") is None:
        return "no_event_type"
    counters = [event.get(field.json_name) for field in FIELDS if field.is_counter]
    return (
        "bad_counter"
        if any(v is not None and parse_integer_literal(v, 32) is None for v in counters)
        else None
    )


def parse_lake_row(text: str | None, bits: int = 32) -> tuple | None:
    if get_parse_error(text) not in (None, "bad_counter"):
        return None
    values = (
        (field, parse_first_object(text).get(field.json_name)) for field in FIELDS
    )
    return tuple(
        parse_integer_literal(value, bits) if field.is_counter else as_text(value)
        for field, value in values
    )


def parse_timestamp(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)"
    if not re.fullmatch(pattern, text or "", re.ASCII):
        return None
    try:
        return datetime.strptime(
            text, "%Y-%m-%dT%H:%M:%S.%f%z" if "." in text else "%Y-%m-%dT%H:%M:%S%z"
        )
    except ValueError:
        return None


def get_unknown_fields(text: str) -> dict:
    return {
        name: value
        for name, value in parse_first_object(text).items()
        if name not in JSON_NAMES
    }


def get_rejection_reasons(body: str | None) -> str | None:
    event = only_object(body)
    return (
        "not_object"
        if event is None
        else ",".join(_get_validation_errors(event)) or None
    )


def parse_coerced_row(body: str | None) -> tuple | None:
    event = only_object(body)
    if event is None:
        return None
    present_fields = [field for field in FIELDS if field.json_name in event]
    coerced_event = {
        field.json_name: _coerce(event[field.json_name], field.is_counter)
        for field in present_fields
    }
    if _get_validation_errors(coerced_event):
        return None
    values = (coerced_event.get(name) for name in JSON_NAMES)
    return tuple(
        (int(v) if v < 2**63 else None) if isinstance(v, JsonNumber) else v
        for v in values
    )


def _coerce(value: object, is_counter: bool) -> object:
    if isinstance(value, list | dict):
        return value
    if not is_counter:
        return as_text(value) or ""
    if value is None or isinstance(value, bool):
        return JsonNumber("1" if value else "0")
    return (
        JsonNumber(value)
        if isinstance(value, str) and re.fullmatch("[0-9]+", value)
        else value
    )


def _get_validation_errors(event: dict) -> list[str]:
    errors = []
    for field in FIELDS:
        name = field.json_name
        value = event.get(field.json_name)
        if name not in event:
            errors += [f"{name}:missing"] if field in REQUIRED_AT_EDGE else []
        elif not field.is_counter:
            errors += [] if isinstance(value, str) else [f"{name}:type"]
        elif not isinstance(value, JsonNumber) or value != value.to_integral_value():
            errors.append(f"{name}:type")
        elif value < 0:
            errors.append(f"{name}:negative")
    return errors
