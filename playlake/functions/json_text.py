"""Strict JSON parsing and validation using Spark's built-in JSON functions.

``from_json`` alone is not enough for validation. With a string schema it cannot distinguish ``7`` from
``"7"``, or null from a missing field. With a typed schema, a duplicate key keeps its last *convertible*
value. Objects are therefore parsed into two representations. *Values* are the decoded members. *Tokens*
record each member's original form: an empty string for a string, the exact literal for a number, ``true``,
``false`` or ``null``, compact JSON with the original number literals for an array or object, and SQL null
for a missing member.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_TOKEN = ""

_MEMBER_MAP_TYPE = "MAP<STRING, STRING>"
_ERROR_FIELD = "_error"
_WHITESPACE = r" \t\r\n"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})'
_UNQUOTED_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+|true|false|null"

# Non-configurable limits of Spark's JSON library.
_MAX_NAME_LENGTH = 50_000
_MAX_OUTPUT_DEPTH = 1_000

# Escaped because Spark cannot print generated code that contains an unmatched closing brace.
_CLOSING_BRACE = r"\x7d"

# Accept standard JSON only, with no limit on nesting depth, number length or string length.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}


def parse_typed(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the given fields of the first JSON value as SQL types; duplicate keys keep their last value."""
    return F.from_json(
        _clear_oversized_names(text), _build_schema_ddl(field_types), _PARSER_OPTIONS
    )


def parse_failed(parsed: Column) -> Column:
    """Check whether ``parse_typed`` encountered malformed JSON or a value it could not convert."""
    return parsed[_ERROR_FIELD].isNotNull()


def may_be_non_string(value: Column) -> Column:
    """Check whether a string returned by ``parse_typed`` may have been a number, boolean, array or object."""
    # Cheap comparisons skip the regex for names, dates and UUIDs, which make up nearly all values.
    has_valid_signs = (
        ~value.contains("-") | value.startswith("-") | value.contains("E-")
    )
    looks_numeric = (
        (value < ":") & has_valid_signs & value.rlike(r"\A-?[\d.]++(?:E-?\d++)?+\z")
    )
    return (
        looks_numeric
        | is_container(value)
        | value.isin("true", "false", '"Infinity"', '"-Infinity"')
    )


def parse_lossless(text: Column, names: Sequence[str]) -> Column:
    """Parse the first JSON value into an ``is_object`` flag and ``values`` and ``tokens`` arrays for ``names``."""

    def build_result(marked: Column) -> Column:
        members = F.array(*(marked[f":{name}"] for name in names))
        return F.struct(
            starts_with_object(text, marked).alias("is_object"),
            F.transform(members, _decode_value).alias("values"),
            F.transform(members, lambda member: to_token(_restore_json(member))).alias(
                "tokens"
            ),
        )

    schema = _build_schema_ddl({f":{name}": "STRING" for name in names})
    return _let(
        F.from_json(
            _encode_scalars(_clear_oversized_names(text)), schema, _PARSER_OPTIONS
        ),
        build_result,
    )


def to_token(value_json: Column) -> Column:
    """Convert a serialized JSON value to its token."""
    return F.regexp_replace(value_json, r'(?s)\A".*+', STRING_TOKEN)


def starts_with_object(text: Column, parsed: Column) -> Column:
    """Check whether ``text`` starts with a complete JSON object that ``parse_typed`` parsed successfully."""
    return (
        text.isNotNull()
        & (text.startswith("{") | text.rlike(rf"\A[{_WHITESPACE}]*+\{{"))
        & ~parse_failed(parsed)
    )


def ends_with_first_object(text: Column) -> Column:
    """Given text that starts with a complete object, check that only whitespace follows it.

    This holds if and only if removing the last non-whitespace character leaves the object incomplete.
    Parsing is skipped when the only closing brace is at the end.
    """
    has_single_closing_brace = text.rlike(
        rf"\A[^{_CLOSING_BRACE}]*+{_CLOSING_BRACE}[{_WHITESPACE}]*+\z"
    )
    truncated = F.regexp_replace(text, rf"[^{_WHITESPACE}][{_WHITESPACE}]*+\z", "")
    return has_single_closing_brace | ~_let(
        parse_typed(truncated, {}), lambda parsed: starts_with_object(truncated, parsed)
    )


def minify_json(text: Column) -> Column:
    """Remove whitespace between the tokens of valid JSON, leaving everything else unchanged."""
    return F.regexp_replace(text, f'("{_STRING_BODY}")|[{_WHITESPACE}]++', "$1")


def type_of(token: Column) -> Column:
    """Return the JSON type of a token, or null for a missing member."""
    return (
        F.when(token == STRING_TOKEN, "string")
        .when(token == "null", "null")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isNotNull(), "number")
    )


def is_container(token: Column) -> Column:
    """Check whether a token is an array or an object."""
    return token.startswith("[") | token.startswith("{")


def is_number(token: Column) -> Column:
    """Check whether a token is a number."""
    return token.rlike(r"\A-?\d")


def is_whole_number(token: Column) -> Column:
    """Check whether a token is a number with no fractional part, such as 5, 5.0 or 1.5e300.

    Inspects the digits directly, since no numeric type represents every JSON number exactly.
    """
    digits = F.regexp_replace(token, "[-.]|[eE].*", "")
    significant_length = F.length(F.regexp_extract(digits, r"\A\d*[1-9]", 0))
    integer_length = F.length(F.regexp_extract(token, r"\d+", 0))
    exponent = F.zeroifnull(F.regexp_extract(token, "[eE](.*)", 1).try_cast("double"))
    return is_number(token) & (
        _is_zero(token) | (significant_length - integer_length <= exponent)
    )


def is_negative(token: Column) -> Column:
    """Check whether a number token is negative; ``-0`` is not."""
    return token.rlike(r"\A-[0.]*+[1-9]")


def integer_text(token: Column) -> Column:
    """Format a whole number token as a plain integer string; return null if it exceeds 38 digits."""
    return F.when(_is_zero(token), "0").otherwise(
        token.try_cast("decimal(38, 0)").cast("string")
    )


def members(text: Column) -> Column:
    """Parse the leading JSON object into an array of ``(name, place, text)`` structs with compact JSON values.

    Number literals are preserved at any depth, and duplicate keys keep their last value.
    """

    def decode_member(entry: Column, position: Column) -> Column:
        return _member_struct(
            F.substr(entry["key"], F.lit(2)), position, _restore_json(entry["value"])
        )

    parsed = F.transform(
        F.map_entries(
            F.from_json(_encode_scalars(text), _MEMBER_MAP_TYPE, _PARSER_OPTIONS)
        ),
        decode_member,
    )
    return _let(
        F.when(_may_exceed_parser_limits(text), _split_members(text)).otherwise(parsed),
        _deduplicate_members,
    )


def may_repeat_names(text: Column) -> Column:
    """Check whether the leading JSON object may have duplicate keys; false guarantees that it has none."""
    return _may_exceed_parser_limits(text) | _let(
        F.map_keys(F.from_json(text, _MEMBER_MAP_TYPE, _PARSER_OPTIONS)),
        _has_duplicates,
    )


def count_names(text: Column) -> Column:
    """Count the distinct keys in the leading JSON object."""
    parsed_names = F.map_keys(F.from_json(text, _MEMBER_MAP_TYPE, _PARSER_OPTIONS))
    names = F.when(
        _may_exceed_parser_limits(text), _split_members(text)["name"]
    ).otherwise(parsed_names)
    return F.array_size(F.array_distinct(names))


def serialize_object(member_array: Column) -> Column:
    """Serialize an array returned by ``members`` as a compact JSON object."""
    serialized = F.transform(
        member_array,
        lambda member: F.concat_ws(":", to_json_string(member["name"]), member["text"]),
    )
    return F.concat(F.lit("{"), F.array_join(serialized, ","), F.lit("}"))


def to_json_string(text: Column) -> Column:
    """Quote and escape ``text`` as a JSON string."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _build_schema_ddl(field_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in {**field_types, _ERROR_FIELD: "STRING"}.items()
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _may_exceed_parser_limits(text: Column) -> Column:
    """Check whether ``text`` may have a key too long for Spark to parse or a value nested too deeply to serialize."""
    open_bracket_count = F.length(F.regexp_replace(text, r"[^\[\x7b]++", ""))
    return (F.length(text) > _MAX_OUTPUT_DEPTH) & (
        (open_bracket_count >= _MAX_OUTPUT_DEPTH)
        | (_clear_oversized_names(text) != text)
    )


def _clear_oversized_names(text: Column) -> Column:
    """Replace valid keys that are too long for the parser with empty strings. No caller requests these keys."""
    long_name_pattern = (
        rf'"{_STRING_CHARACTER}{{{_MAX_NAME_LENGTH // 4},}}+"(?=[{_WHITESPACE}]*+:)'
    )
    sanitized = F.regexp_replace(
        text, f'{long_name_pattern}|"({_STRING_BODY})"?', '"$1"'
    )
    return F.when(F.octet_length(text) >= _MAX_NAME_LENGTH, sanitized).otherwise(text)


def _encode_scalars(text: Column) -> Column:
    """Encode the string ``"a"`` as ``":a"`` and the scalar ``1.50`` as ``"1.50:"`` to prevent parser normalization."""
    return F.regexp_replace(
        text,
        rf'"({_STRING_BODY})"?|({_UNQUOTED_SCALAR})(?![{_WHITESPACE}]*+:)',
        '"$2:$1"',
    )


def _restore_json(marked: Column) -> Column:
    """Restore the JSON for a value parsed as a string from ``_encode_scalars`` output."""
    return (
        F.when(marked.startswith(":"), to_json_string(F.substr(marked, F.lit(2))))
        .when(
            is_container(marked),
            F.regexp_replace(
                marked, rf'"([-+.\w]++):"|("):({_STRING_BODY}")', "$1$2$3"
            ),
        )
        .otherwise(F.substring_index(marked, ":", 1))
    )


def _decode_value(marked: Column) -> Column:
    """Like ``_restore_json``, but strings are unquoted and unescaped, and JSON null becomes SQL null."""
    return F.when(marked.startswith(":"), F.substr(marked, F.lit(2))).when(
        marked != "null:", _restore_json(marked)
    )


def _member_struct(name: Column, position: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), position.alias("place"), text.alias("text"))


def _split_members(text: Column) -> Column:
    """Split a valid object into members by tracking bracket depth. Slower than the parser, but has no size limits."""

    def update_state(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + F.when(segment.rlike(r"[\[\x7b]\z"), 1).when(
            segment.endswith(","), 0
        ).otherwise(-1)
        boundaries = F.when(
            (acc["depth"] == 1) & (depth <= 1),
            F.array_append(acc["cuts"], acc["count"] + 1),
        )
        return F.when(acc["depth"] == 0, acc).otherwise(
            build_state(depth, acc["count"] + 1, boundaries.otherwise(acc["cuts"]))
        )

    def build_state(depth: Column, count: Column, boundaries: Column) -> Column:
        return F.struct(
            depth.alias("depth"), count.alias("count"), boundaries.alias("cuts")
        )

    def parse_member(member: Column, position: Column) -> Column:
        name, value = (
            F.regexp_extract(member, rf'(?s)\A("{_STRING_BODY}"):(.*).\z', group)
            for group in (1, 2)
        )
        return _member_struct(
            F.from_json(
                F.concat(F.lit("["), name, F.lit("]")), "ARRAY<STRING>", _PARSER_OPTIONS
            )[0],
            position,
            value,
        )

    def group_segments(segments: Column) -> Column:
        def join_segments(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(
                ends,
                lambda end, i: F.array_join(
                    F.slice(segments, boundaries[i] + 1, end - boundaries[i]), ""
                ),
            )

        initial_state = build_state(F.lit(1), F.lit(1), F.array(F.lit(1)))
        return F.aggregate(
            F.slice(segments, 2, F.size(segments)),
            initial_state,
            update_state,
            lambda acc: join_segments(acc["cuts"]),
        )

    # A segment ends at the next bracket or comma outside a string literal.
    segment_pattern = rf'(?:"{_STRING_BODY}"|[^"\[\]\x7b{_CLOSING_BRACE},]++)*+[\[\]\x7b{_CLOSING_BRACE},]'
    raw_members = _let(
        F.regexp_extract_all(minify_json(text), F.lit(rf"\G{segment_pattern}"), 0),
        group_segments,
    )
    return F.transform(
        F.filter(raw_members, lambda member: member.startswith('"')), parse_member
    )


def _deduplicate_members(every: Column) -> Column:
    """Keep the last member for each key, in source order. Sorting keeps this fast for very large objects."""
    names = every["name"]

    def keep_if_last(member: Column, next_name: Column) -> Column:
        return F.when(~member["name"].eqNullSafe(next_name), member)

    next_names = F.slice(F.sort_array(names), 2, F.size(names))
    deduplicated = F.array_compact(
        F.zip_with(F.sort_array(every), next_names, keep_if_last)
    )
    ordered_members = F.array_sort(
        deduplicated, lambda left, right: left["place"] - right["place"]
    )
    return F.when(_has_duplicates(names), ordered_members).otherwise(every)


def _has_duplicates(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def _is_zero(token: Column) -> Column:
    return token.rlike(r"\A-?[0.]++(?![1-9])")
