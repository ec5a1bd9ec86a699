"""Access to the lake table in any supported storage format."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake.schema import FIELDS, LAKE_SCHEMA
from playlake.sources.table import Table

EVENT_DATE = "event_date"

_READ_TIMEOUT_SECONDS = 120


def get_or_create_lake_table(
    spark: SparkSession,
    path: str,
    by_day: bool = False,
    schema: StructType = LAKE_SCHEMA,
) -> Table:
    """Get or create the lake table, partitioned by ``event_date`` if ``by_day`` is set."""
    if by_day:
        return Table(spark, path).create(
            StructType([*schema]).add(EVENT_DATE, "date"), partition_by=EVENT_DATE
        )
    return Table(spark, path).create(schema)


def read_lake(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read events from a playlake table, plain Parquet files, or another format such as ``delta``.

    If a stream is appending, only complete batches are visible. External tables may use the JSON field
    names, which are mapped to the lake column names.
    """
    table = Table(spark, path)
    is_playlake_table = table.exists() and not table.layout.taken_over
    events_df = (
        _read_committed_batches(table)
        if is_playlake_table
        else spark.read.load(path, table_format)
    )
    return events_df.withColumnsRenamed(
        {field.json_name: field.column for field in FIELDS}
    )


def with_json_names(events_df: DataFrame) -> DataFrame:
    """Rename the event columns to their JSON field names."""
    return events_df.withColumnsRenamed(
        {field.column: field.json_name for field in FIELDS}
    )


def _read_committed_batches(table: Table) -> DataFrame:
    deadline = time.monotonic() + _READ_TIMEOUT_SECONDS
    while (df := table.read_between_writes()) is None:
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"a write to {table.path} does not end; restarting its job finishes it"
            )
        time.sleep(0.1)
    return df
