"""Detect NDJSON archive lines corrupted by interrupted appends and recover events from them.

An interrupted append leaves an unterminated line, which the next append continues. The loader reads
only the first object on each line, so it drops the concatenated event.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import all_of
from playlake.operators import parsing, payloads
from playlake.schema import FIELDS

_BEFORE_OBJECT = r'(?=\x7b\s*+")'
_BETWEEN_OBJECTS = r"(?<=\x7d)(?=\s*+\x7b)"


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines that the loader skips, corrupts or only partially reads, with the first matching ``reason``.

    The lake parser's reasons take precedence over ``trailing_text``.
    """
    reason = F.coalesce(
        parsing.faults()["reason"], F.when(~payloads.is_only_object(), "trailing_text")
    )
    classified_df = payloads.opened(lines_df, "line_text").select(
        "line_id", reason.alias("reason"), "line_text"
    )
    return classified_df.filter(F.isnotnull("reason"))


def recover_embedded_events(lines_df: DataFrame) -> DataFrame:
    """Recover complete events that start partway through a malformed line, as lake rows with their ``line_id``.

    Parsing is attempted from each opening brace to the end of the line. A brace in a JSON value position most
    likely starts a nested object, so it is accepted only if the object has all eight fields and is not enclosed
    by anything, as when an append was interrupted right after a key.
    """
    parts, index = F.col("pieces"), F.col("place")
    # Count brackets only from the first object: a top-level array contains events, not nested values.
    prefix = F.regexp_replace(
        F.array_join(F.slice(parts, 1, index), ""), r"\A[^\x7b]*+", ""
    )
    in_array = F.regexp_count(prefix, F.lit(r"\[")) > F.regexp_count(
        prefix, F.lit(r"\]")
    )
    expects_value = parts[index - 1].rlike(r'"\s*+:\s*+\z') | (
        parts[index - 1].rlike(r"[\[,]\s*+\z") & in_array
    )
    suffix = F.array_join(F.slice(parts, index + 1, F.size(parts)), "")
    candidates_df = (
        payloads.opened(lines_df, "line_text")
        .filter(~payloads.is_only_object())
        .select(
            "line_id",
            F.split(F.btrim("line_text", F.lit(" \t\r\n")), _BEFORE_OBJECT).alias(
                "pieces"
            ),
        )
        .select(
            "*",
            F.explode(
                F.slice(F.sequence(F.lit(0), F.size(parts) - 1), 2, F.size(parts))
            ).alias("place"),
        )
        .select("line_id", expects_value.alias("expects_value"), suffix.alias("rest"))
        .withColumn("first_part", F.split("rest", _BETWEEN_OBJECTS, 2)[0])
    )
    has_all_fields = F.col(payloads.IS_CANONICAL) | all_of(
        payloads.token(field).isNotNull() for field in FIELDS
    )
    is_standalone = has_all_fields & payloads.is_only_object()
    embedded_df = payloads.opened(candidates_df, "first_part").filter(
        ~F.col("expects_value") | is_standalone
    )
    return parsing.parse_events(
        embedded_df.select("line_id", "rest"), "rest", keep=["line_id"]
    )
