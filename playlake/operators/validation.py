"""Schema validation at the edge, which accepts or rejects each request body as a whole.

A body must be exactly one JSON object. Player ID, timestamp and event type are required. When present,
text fields must be strings and counters must be non-negative integers of any size. Unknown fields
are allowed.

All transformations are row-level and support both batch and streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import json_text
from playlake.functions.columns import any_of, built_once
from playlake.functions.frames import with_columns_evaluated_once
from playlake.functions.json_text import STRING_TOKEN
from playlake.operators import payloads
from playlake.schema import COUNTERS, FIELDS, PLAYER_ID, REQUIRED_AT_EDGE, Field

STATUS_ACCEPTED = 202
STATUS_REJECTED = 400


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and any rejection ``reasons``, e.g. ``timestamp:missing,zone:type``."""
    return with_validation_results(payloads.opened(requests, "body")).select(
        *requests.columns, "accepted", "reasons"
    )


def with_validation_results(
    parsed: DataFrame, token_of: Callable[[Field], Column] = payloads.token
) -> DataFrame:
    """Add ``reasons`` and ``accepted`` to parsed payloads, validating the token ``token_of`` returns per field."""
    return with_columns_evaluated_once(
        parsed, {"reasons": _rejection_reasons(token_of)}
    ).withColumn("accepted", F.isnull("reasons"))


def extract_accepted_fields(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return accepted requests, replacing the body with the given text fields as lake columns."""
    accepted = with_validation_results(payloads.opened(requests, "body")).filter(
        "accepted"
    )
    text_cols = [_text(field).alias(field.column) for field in fields]
    return accepted.select("request_id", "received_at", *text_cols)


def with_entries(requests: DataFrame, coerce: bool = False) -> DataFrame:
    """Add ``status_code`` to every request, and ``player_id`` and ``entry_text`` to accepted ones.

    An entry is the body as single-line JSON, including unknown fields. Downstream consumers must see exactly
    the validated values, so overridden duplicate keys are dropped and counters are normalized (``5.0``
    becomes ``5``). All other bodies are only minified. With ``coerce``, scalars are converted as in
    ``coerce_requests``, and the entry holds the coerced values.
    """
    is_accepted = F.col("accepted")
    validated = (
        _validate_with_coercion(requests)
        if coerce
        else with_validation_results(payloads.opened(requests, "body"))
    )
    return payloads.with_members(
        validated, where=is_accepted & _needs_rewriting(coerce)
    ).select(
        *requests.columns,
        F.when(is_accepted, STATUS_ACCEPTED)
        .otherwise(STATUS_REJECTED)
        .alias("status_code"),
        F.when(
            is_accepted, _coerced_value(PLAYER_ID) if coerce else _text(PLAYER_ID)
        ).alias("player_id"),
        F.when(is_accepted, _entry_text(coerce)).alias("entry_text"),
    )


def extract_accepted_entries(requests: DataFrame, coerce: bool = False) -> DataFrame:
    """Return accepted requests, replacing the body with ``player_id`` and ``entry_text``."""
    return (
        with_entries(requests, coerce)
        .filter(F.col("status_code") == STATUS_ACCEPTED)
        .drop("body", "status_code")
    )


def coerce_requests(requests: DataFrame) -> DataFrame:
    """Coerce scalars to their declared types and return the accepted requests as lake columns.

    For text fields, null becomes an empty string, and numbers and booleans become their JSON text. For
    counters, null and false become 0, true becomes 1, and digit strings are parsed as integers. Counters
    are cast to bigint and become null on overflow.
    """
    accepted = _validate_with_coercion(requests).filter("accepted")
    return accepted.select(
        "request_id", *(_coerced_value(field).alias(field.column) for field in FIELDS)
    )


def _validate_with_coercion(requests: DataFrame) -> DataFrame:
    coerced_counters = {
        f"_coerced_{field.column}": _coerce_counter(field) for field in COUNTERS
    }
    return with_validation_results(
        payloads.opened(requests, "body").withColumns(coerced_counters), _coerced_token
    )


@built_once
def _rejection_reasons(token_of: Callable[[Field], Column]) -> Column:
    field_errors = F.concat_ws(
        ",", *(_field_error(field, token_of(field)) for field in FIELDS)
    )
    return (
        F.when(F.col(payloads.IS_CANONICAL), None)
        .when(~payloads.is_only_object(), "not_object")
        .otherwise(F.nullif(field_errors, F.lit("")))
    )


def _field_error(field: Field, token: Column) -> Column:
    name = field.json_name
    presence_check = F.when(
        token.isNull(), f"{name}:missing" if field in REQUIRED_AT_EDGE else None
    )
    if not field.is_counter:
        return presence_check.when(token != STRING_TOKEN, f"{name}:type")
    type_check = presence_check.when(~json_text.is_whole_number(token), f"{name}:type")
    return type_check.when(json_text.is_negative(token), f"{name}:negative")


@built_once
def _text(field: Field) -> Column:
    return payloads.canonical_field_or(field, payloads.value(field))


@built_once
def _needs_rewriting(coerce: bool) -> Column:
    format_checks = [payloads.token(field).rlike(r"\D|\A\z") for field in COUNTERS]
    coercion_checks = [
        payloads.token(field) != STRING_TOKEN
        for field in FIELDS
        if coerce and not field.is_counter
    ]
    return any_of(format_checks + coercion_checks) | json_text.may_repeat_names(
        F.col(payloads.NONCANONICAL_TEXT)
    )


@built_once
def _entry_text(coerce: bool) -> Column:
    def serialize_field(field: Field) -> Column:
        if not field.is_counter:
            return json_text.to_json_string(_coerced_value(field))
        token = _coerced_token(field) if coerce else payloads.token(field)
        return F.coalesce(
            json_text.integer_text(token), F.regexp_replace(token, r"\A0+(?=\d)", "")
        )

    def normalize_member(member: Column) -> Column:
        fields = FIELDS if coerce else COUNTERS
        replacements = (
            F.when(member["name"] == field.json_name, serialize_field(field))
            for field in fields
        )
        return member.withField("text", F.coalesce(*replacements, member["text"]))

    return (
        F.when(F.col(payloads.IS_CANONICAL), F.col("body"))
        .when(F.isnull(payloads.MEMBERS), json_text.minify_json(F.col("body")))
        .otherwise(
            json_text.serialize_object(F.transform(payloads.MEMBERS, normalize_member))
        )
    )


def _coerce_counter(field: Field) -> Column:
    token = payloads.token(field)
    value = payloads.value(field)
    return (
        F.when(token.isin("null", "false"), "0")
        .when(token == "true", "1")
        .when((token == STRING_TOKEN) & value.rlike(r"\A[0-9]++\z"), value)
        .otherwise(token)
    )


def _coerced_token(field: Field) -> Column:
    if field.is_counter:
        return F.col(f"_coerced_{field.column}")
    token = payloads.token(field)
    return F.when(~json_text.is_container(token), STRING_TOKEN).otherwise(token)


def _coerced_value(field: Field) -> Column:
    if field.is_counter:
        return payloads.canonical_field_or(
            field, json_text.integer_text(_coerced_token(field))
        ).try_cast("bigint")
    token = payloads.token(field)
    text = (
        F.when(token == STRING_TOKEN, payloads.value(field))
        .when(token == "null", "")
        .otherwise(token)
    )
    return payloads.canonical_field_or(field, text)
