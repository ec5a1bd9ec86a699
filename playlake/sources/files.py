"""Readers for append-only directories: landed requests, logs, buffers and archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake.session import get_parallelism
from playlake.sources.table import Table

LINE_SCHEMA = StructType().add("line_text", "string")

# NDJSON lines are delimited by line feeds only; a carriage return is part of the line.
_READER_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

_BATCH_BYTES_PER_TASK = 256 * 2**20


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the file at ``path``, or recursively read all files under it."""
    return spark.read.load(path, file_format, schema, **_READER_OPTIONS)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str | int | None,
) -> DataFrame:
    """Stream existing and new files under ``path``, passing ``options`` to Spark's file source.

    Unless ``options`` sets another rate limit or ``maxBytesPerTrigger=None``, micro-batches are sized to the
    cluster, so a failure reprocesses one batch rather than the entire backlog. Spark tracks file names for
    ``maxFileAge`` (one week by default) and treats files with older timestamps as already processed.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * get_parallelism(spark)
        )
    non_null_options = {
        name: value for name, value in options.items() if value is not None
    }
    return spark.readStream.load(
        path, file_format, schema, **(_READER_OPTIONS | non_null_options)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of an NDJSON file or directory into a ``line_text`` column."""
    return read_files(spark, path, LINE_SCHEMA, "text")


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from an NDJSON directory."""
    return stream_files(spark, path, LINE_SCHEMA, "text", **options)


def get_or_create_line_table(spark: SparkSession, path: str) -> Table:
    """Get or create an append-only table of UTF-8 text files, used as a buffer or archive."""
    return Table(spark, path).create(LINE_SCHEMA, file_format="text", append_only=True)
