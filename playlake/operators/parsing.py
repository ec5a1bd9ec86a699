"""Lenient parsing of event JSON into the lake schema, and serialization back to JSON.

A payload is an event if its first JSON value is a complete object with a player id and an event
type. No other check drops a record: a counter that is not a 32-bit integer literal becomes null, a
non-string value in a string field keeps its JSON text, and unknown fields and trailing text are ignored.

All transformations are row-wise and support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import json_text
from playlake.functions.columns import any_of, built_once
from playlake.operators import payloads
from playlake.schema import (
    COUNTERS,
    EVENT_TYPE,
    FIELDS,
    JSON_NAMES,
    PLAYER_ID,
    REQUIRED_IN_LAKE,
    Field,
)


def parse_events(
    records: DataFrame, column: str = "msg_value", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``column`` (string or UTF-8 bytes) into one row per event: the ``keep`` columns, then the lake columns."""
    return _decode_event_payloads(records, column).select(*keep, *_lake_columns("int"))


def parse_with_errors(records: DataFrame, column: str = "msg_value") -> DataFrame:
    """Return every record with ``is_event``, the ``reason`` it is dropped or loses a value, and the lake columns."""
    validated = payloads.opened(records, column).withColumns(faults())
    return validated.select(*records.columns, *faults(), *_lake_columns("int"))


def parse_wide_events(
    records: DataFrame, column: str = "msg_value", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse like ``parse_events``, but with 64-bit counters and unknown fields collected into one JSON object."""
    unknown_fields = F.filter(
        payloads.MEMBERS, lambda member: ~member["name"].isin(*JSON_NAMES)
    )
    events = payloads.with_members(_decode_event_payloads(records, column)).withColumn(
        "_unknown", unknown_fields
    )
    extra_count = F.zeroifnull(F.array_size("_unknown"))
    return events.select(
        *keep,
        *_lake_columns("bigint"),
        extra_count.alias("extra_count"),
        F.when(extra_count > 0, json_text.serialize_object(F.col("_unknown"))).alias(
            "extra_json"
        ),
    )


def with_event_fields(
    lines: DataFrame, column: str, fields: Sequence[Field]
) -> DataFrame:
    """Add the lake columns for ``fields``, plus ``field_count``, the number of distinct keys in each JSON line."""
    key_count = json_text.count_names(F.col(payloads.NONCANONICAL_TEXT))
    return payloads.opened(lines, column).select(
        *(_lake_column(field, "int") for field in fields),
        F.when(F.col(payloads.IS_CANONICAL), len(FIELDS))
        .otherwise(key_count)
        .alias("field_count"),
        *lines.columns,
    )


def to_json_lines(events: DataFrame) -> DataFrame:
    """Serialize each lake row to compact event JSON in ``line_text``, omitting null columns."""
    event = F.struct(*(F.col(field.column).alias(field.json_name) for field in FIELDS))
    return events.select(
        F.to_json(event, {"ignoreNullFields": "true"}).alias("line_text")
    )


@built_once
def faults() -> dict[str, Column]:
    """Build the ``is_event`` and ``reason`` (first parse error) columns for the output of ``payloads.opened``."""
    counter_tokens = map(payloads.token, COUNTERS)
    has_invalid_counter = any_of(
        (token != "null") & token.try_cast("int").isNull() for token in counter_tokens
    )
    reason = (
        F.when(F.col(payloads.IS_CANONICAL), None)
        .when(F.isnull(payloads.NONCANONICAL_TEXT), "no_value")
        .when(~payloads.is_object(), "not_object")
        .when(payloads.value(PLAYER_ID).isNull(), "no_player_id")
        .when(payloads.value(EVENT_TYPE).isNull(), "no_event_type")
        .when(has_invalid_counter, "bad_counter")
    )
    return {"is_event": _is_event(), "reason": reason}


@built_once
def _is_event() -> Column:
    has_missing_field = any_of(
        payloads.value(field).isNull() for field in REQUIRED_IN_LAKE
    )
    return F.col(payloads.IS_CANONICAL) | (payloads.is_object() & ~has_missing_field)


@built_once
def _lake_column(field: Field, counter_type: str) -> Column:
    return (
        _counter_text(field).try_cast(counter_type)
        if field.is_counter
        else _text(field)
    ).alias(field.column)


def _lake_columns(counter_type: str) -> list[Column]:
    return [_lake_column(field, counter_type) for field in FIELDS]


def _decode_event_payloads(records: DataFrame, column: str) -> DataFrame:
    return payloads.opened(records, column, spot_plain=False).filter(_is_event())


def _counter_text(field: Field) -> Column:
    return payloads.canonical_field_or(field, payloads.token(field))


def _text(field: Field) -> Column:
    text = payloads.canonical_field_or(field, payloads.value(field))
    # Events always have their required fields; making the column non-nullable avoids the table's null check.
    return F.coalesce(text, F.lit("")) if field in REQUIRED_IN_LAKE else text
