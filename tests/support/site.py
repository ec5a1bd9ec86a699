"""A minimal local deployment for streaming tests."""

import time
from collections.abc import Callable
from functools import partial

from playlake.schema import REQUEST_SCHEMA
from playlake.sources.files import stream_files
from playlake.sources.log import FileLog
from playlake.sources.table import Table
from playlake.streaming.runner import run_available_now
from tests.support.build import at, append_parquet_file, log_record


class Deployment:
    """Manage the source, table and checkpoint directories of a test deployment."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.next_offset = 0
        (folder / "log").mkdir()
        self.log = FileLog(spark, self / "log")

    def __truediv__(self, name: str) -> str:
        return str(self.folder / name)

    def append(self, *values: str | None) -> None:
        records = [
            log_record(self.next_offset + index, value)
            for index, value in enumerate(values)
        ]
        append_parquet_file(self.folder / "log", "event_log", records)
        self.next_offset += len(values)

    def receive(self, *bodies: str | None):
        requests = [
            (self.next_offset + index, at(0), body) for index, body in enumerate(bodies)
        ]
        self.next_offset += len(bodies)
        requests_dir = append_parquet_file(
            self.folder / "requests", "edge_requests", requests
        )
        return stream_files(self.spark, requests_dir, REQUEST_SCHEMA)

    def consume(self, job: Callable, *tables: str, **options: object) -> None:
        """Run a streaming job until it has processed all available log records."""
        run_available_now(
            partial(
                job,
                self.log,
                *(self / name for name in tables),
                self / "checkpoint",
                **options
            )
        )

    def players_in(self, name: str) -> list[str]:
        return sorted(
            row.player_id for row in Table(self.spark, self / name).read().collect()
        )


def wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)
