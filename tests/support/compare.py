"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from playlake.sources.dataset import TABLE_SCHEMAS


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row, normalizing timestamps to naive UTC and rounding floats."""
    if isinstance(rows, DataFrame):
        rows = (row.values() for row in rows.toArrow().to_pylist())
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_duckdb_query(data_dir, sql)
    assert df.columns == expected_columns
    assert to_multiset(df) == to_multiset(expected_rows)


def read_with_spark_and_duckdb(
    spark: SparkSession, path: str, *columns: str
) -> Counter:
    """Read ``path`` as plain Parquet with Spark and DuckDB, assert that they agree and return the rows."""
    rows = to_multiset(spark.read.parquet(path).select(*columns or "*"))
    assert (
        to_multiset(
            duckdb.sql(
                f"SELECT {', '.join(columns or '*')} FROM '{path}/**/*.parquet'"
            ).fetchall()
        )
        == rows
    )
    return rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
