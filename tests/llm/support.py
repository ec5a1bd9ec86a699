"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.frames import create_small_dataframe

# Names that operators use for their internal columns.
CONFLICTING_COLUMNS = ("row_id", "_row_id", "_places", "block", "start", "a.b")

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of up to two partitions, adding columns with conflicting names set to ``extra``."""
    df = create_small_dataframe(spark, list(rows), schema).coalesce(2)
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", *extra_columns)


def assert_extra_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
