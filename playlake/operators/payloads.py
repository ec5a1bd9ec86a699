"""Field extraction from event JSON, shared by edge validation and lake parsing.

Each payload is parsed once with a typed schema. It is reparsed into the two lossless views of
:mod:`playlake.functions.json_text` only if the original representation of a value is ambiguous.

Edge validation has more checks to run, so it uses a fast path for *canonical* payloads: compact JSON with all
eight fields in order, no escapes and small counters. A single regex match proves that such a payload passes
every rule, and its fields can be extracted by splitting on quotes.

The expressions refer to intermediate columns with fixed names, so each only needs to be built once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import json_text
from playlake.functions.columns import any_of, built_once
from playlake.functions.frames import with_columns_evaluated_once
from playlake.schema import FIELDS, JSON_NAMES, Field

# Intermediate columns added by ``opened`` and ``with_members``.
IS_CANONICAL = "_is_plain"
NONCANONICAL_TEXT = "_odd_text"
MEMBERS = "_members"
_TEXT = "_text"
_TYPED = "_typed"
_EXACT = "_exact"

# Java's regex engine matches a list of individual characters much faster than a character range.
_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(0x20))


def _format_canonical_members(string: str, counter: str) -> str:
    return ",".join(
        f'"{field.json_name}":{counter if field.is_counter else string}'
        for field in FIELDS
    )


_CANONICAL_STRING_PATTERN = rf'"[^"\\{_CONTROL_CHARACTERS}]*+"'
_CANONICAL_COUNTER_PATTERN = "(?:0|[1-9][0-9]{0,8}+)"
_CANONICAL_PAYLOAD_PATTERN = rf"\A\{{{_format_canonical_members(_CANONICAL_STRING_PATTERN, _CANONICAL_COUNTER_PATTERN)}\}}\z"

# Segment layout of any canonical payload when split on double quotes.
_CANONICAL_SEGMENTS = _format_canonical_members('""', "0").split('"')


def opened(df: DataFrame, column: str, spot_plain: bool = True) -> DataFrame:
    """Add the intermediate parsing columns for the payloads in ``column`` (string or UTF-8 bytes).

    Invalid UTF-8 is decoded as replacement characters so that it never reaches a string column. If ``spot_plain``
    is false, all payloads are treated as non-canonical, which is cheaper when they only need to be parsed.
    """
    text = F.col(_TEXT)
    classified = (
        df.withColumn(_TEXT, F.make_valid_utf8(F.col(column).cast("string")))
        .withColumn(
            IS_CANONICAL,
            (
                text.rlike(_CANONICAL_PAYLOAD_PATTERN).eqNullSafe(True)
                if spot_plain
                else F.lit(False)
            ),
        )
        .withColumn(NONCANONICAL_TEXT, F.when(~F.col(IS_CANONICAL), text))
        .withColumn(_TYPED, _typed_view())
    )
    return with_columns_evaluated_once(
        classified,
        {
            IS_CANONICAL: F.col(IS_CANONICAL),
            _TYPED: F.col(_TYPED),
            _EXACT: _exact_views(),
        },
    )


@built_once
def is_object() -> Column:
    """Check whether the payload's first JSON value is a complete object."""
    starts_with_object = json_text.starts_with_object(
        F.col(NONCANONICAL_TEXT), F.col(_TYPED)
    )
    return F.col(IS_CANONICAL) | F.coalesce(
        F.col(_EXACT)["is_object"], starts_with_object
    )


@built_once
def is_only_object() -> Column:
    """Check whether the payload is a single JSON object with no trailing content."""
    return F.col(IS_CANONICAL) | (
        is_object() & json_text.ends_with_first_object(F.col(NONCANONICAL_TEXT))
    )


@built_once
def token(field: Field) -> Column:
    """Return the field's JSON token in a non-canonical payload."""
    typed_text = _typed_text(field)
    return F.when(
        F.isnull(_EXACT),
        typed_text if field.is_counter else F.left(typed_text, F.lit(0)),
    ).otherwise(F.col(_EXACT)["tokens"][FIELDS.index(field)])


@built_once
def value(field: Field) -> Column:
    """Return the field's value in a non-canonical payload: strings decoded, others as JSON with numbers verbatim."""
    return F.when(F.isnull(_EXACT), _typed_text(field)).otherwise(
        F.col(_EXACT)["values"][FIELDS.index(field)]
    )


def canonical_field_or(field: Field, fallback: Column) -> Column:
    """Return the field's text if the payload is canonical, otherwise ``fallback``."""
    key_index = _CANONICAL_SEGMENTS.index(field.json_name)
    text = (
        F.btrim(_canonical_segment(key_index + 1), F.lit(":,"))
        if field.is_counter
        else _canonical_segment(key_index + 2)
    )
    return F.when(F.col(IS_CANONICAL), text).otherwise(fallback)


def with_members(df: DataFrame, where: Column | bool = True) -> DataFrame:
    """Add ``MEMBERS``: all top-level members of non-canonical payloads matching ``where``, otherwise null."""
    return with_columns_evaluated_once(
        df, {MEMBERS: F.when(~F.col(IS_CANONICAL) & where, _members())}
    )


def _canonical_segment(index: int) -> Column:
    """Extract a quote-delimited segment of a canonical payload, scanning from the nearer end."""
    from_end = len(_CANONICAL_SEGMENTS) - index
    if index < from_end:
        return F.substring_index(F.substring_index(_TEXT, '"', index + 1), '"', -1)
    return F.substring_index(F.substring_index(_TEXT, '"', -from_end), '"', 1)


def _typed_text(field: Field) -> Column:
    return F.col(_TYPED)[field.json_name].cast("string")


@built_once
def _typed_view() -> Column:
    field_types = {
        field.json_name: "BIGINT" if field.is_counter else "STRING" for field in FIELDS
    }
    return json_text.parse_typed(F.col(NONCANONICAL_TEXT), field_types)


@built_once
def _exact_views() -> Column:
    """Return the lossless parse if the typed parse is ambiguous, otherwise null.

    It is ambiguous if a conversion failed, a string field may have held another type, or a null may be explicit.
    """
    text = F.col(NONCANONICAL_TEXT)
    typed = F.col(_TYPED)
    is_ambiguous = (
        json_text.parse_failed(typed)
        | any_of(
            json_text.may_be_non_string(typed[field.json_name])
            for field in FIELDS
            if not field.is_counter
        )
        | (any_of(typed[name].isNull() for name in JSON_NAMES) & text.contains("null"))
    )
    return F.when(is_ambiguous, json_text.parse_lossless(text, JSON_NAMES))


@built_once
def _members() -> Column:
    return json_text.members(F.col(NONCANONICAL_TEXT))
