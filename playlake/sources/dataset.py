"""A dataset is a directory with one Parquet table for each stage of the two ingestion pipelines.

The log pipeline is ``edge_requests`` -> ``event_log`` -> ``lake_events``, with committed offsets in
``consumer_offsets``. The legacy buffer pipeline is ``buffer_entries`` -> ``archive_lines``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playlake import schema
from playlake.sources.files import read_files, stream_files
from playlake.sources.log import FileLog

TABLE_SCHEMAS = {
    "edge_requests": schema.REQUEST_SCHEMA,
    "event_log": schema.LOG_SCHEMA,
    "lake_events": schema.LAKE_SCHEMA,
    "consumer_offsets": schema.CONSUMER_OFFSET_SCHEMA,
    "buffer_entries": schema.BUFFER_ENTRY_SCHEMA,
    "archive_lines": schema.ARCHIVE_LINE_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Provides access to the tables at ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_files(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_files(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def lake(self) -> DataFrame:
        return self.read("lake_events")

    @property
    def requests(self) -> DataFrame:
        return self.read("edge_requests")

    @property
    def log(self) -> FileLog:
        return FileLog(self.spark, self.path("event_log"))
