"""Schema enforcement: the entire batch is rejected if it does not match the table schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.functions.columns import any_of


class SchemaMismatchError(ValueError):
    """Raised when a batch does not match the table schema. The message names the offending column."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and reorder its columns to match.

    Columns are matched by name, and missing nullable columns are filled with nulls. Columns must never
    be cast or dropped, which is why this does not use ``DataFrame.to``.
    """
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    for name, actual_type in actual_types.items():
        if name not in expected_types:
            raise SchemaMismatchError(f"column {name} is not in the table")
        if actual_type != expected_types[name]:
            raise SchemaMismatchError(
                f"column {name} is {actual_type}, but the table holds {expected_types[name]}"
            )
    if df.columns == schema.names:
        return df
    missing_fields = [field for field in schema if field.name not in actual_types]
    for field in missing_fields:
        if not field.nullable:
            raise SchemaMismatchError(f"required column {field.name} is absent")
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(*schema.names)


def get_nullable_required_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return the columns that are required by ``schema`` but nullable in ``df``."""
    return [
        field.name
        for field in schema
        if not field.nullable and df.schema[field.name].nullable
    ]


def validate_not_null(written_df: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise if newly written files have a null in a required column. The filter can use Parquet statistics."""
    first_null_column = F.coalesce(
        *(F.when(F.isnull(name), name) for name in required_columns)
    )
    if (
        invalid_column := written_df.filter(any_of(map(F.isnull, required_columns)))
        .agg(F.min(first_null_column))
        .first()[0]
    ):
        raise SchemaMismatchError(f"required column {invalid_column} holds a null")
