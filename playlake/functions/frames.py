"""Helpers for creating DataFrames and controlling their query plans."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not re-evaluate them.

    Predicate pushdown inlines projected expressions into a filter, but Spark never pushes a filter
    below the generator that produces its input.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers that a plain list would start."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
