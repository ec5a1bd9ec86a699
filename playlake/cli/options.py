"""Shared CLI options and helpers for opening the inputs they specify."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs.compaction import TARGET_FILE_BYTES
from playlake.plans.catalog import get_all_queries
from playlake.sources.lake import read_lake
from playlake.sources.log import DEFAULT_PARTITIONS, Log, open_log
from playlake.sources.table import BatchMarker
from playlake.streaming.archive import MAX_FILE_AGE_DAYS


def offsets(text: str) -> dict[int, int]:
    """Parse a JSON object that maps partitions to offsets."""
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


# Option definitions for all commands. Options without a default are required.
OPTIONS = {
    "accepted": {"help": "table for the accepted requests"},
    "archive": {"help": "NDJSON archive folder"},
    "buffer": {"help": "folder of queued events"},
    "by-day": {
        "help": "give a new lake one folder per event day",
        "action": "store_true",
        "default": False,
    },
    "checkpoint": {"help": "checkpoint folder, on storage that all executors share"},
    "clear": {
        "help": "take drained files out of the buffer",
        "action": "store_true",
        "default": False,
    },
    "coerce": {
        "help": "convert scalars of the wrong type",
        "action": "store_true",
        "default": False,
    },
    "cutoff": {
        "help": "first UTC day to keep, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "data": {"help": "dataset folder"},
    "date": {
        "help": "only this UTC day, as YYYY-MM-DD",
        "type": date.fromisoformat,
        "default": None,
    },
    "end": {
        "help": "offset to stop before in each partition, as JSON",
        "type": offsets,
        "default": None,
    },
    "forget-after": {
        "help": "how long to remember an event, as in '3 days'",
        "default": None,
    },
    "format": {"help": "format of the lake, such as delta", "default": "parquet"},
    "history": {
        "help": "compacted NDJSON folder that takes over the loaded files' lines",
        "default": None,
    },
    "interval": {
        "help": "seconds from one batch to the next",
        "type": float,
        "default": 0,
    },
    "json-names": {
        "help": "with --format: keep the JSON names",
        "action": "store_true",
        "default": False,
    },
    "lake": {"help": "lake table"},
    "lines": {"help": "Parquet table of archive lines (line_id, line_text)"},
    "log": {"help": "log folder, or kafka://servers/topic"},
    "log-options": {
        "help": "options for the log's connector, as JSON",
        "type": json.loads,
        "default": None,
    },
    "metrics": {
        "help": "table for the figures of each batch of the lake writer",
        "default": None,
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
    },
    "once": {
        "help": "process what has arrived, then exit",
        "action": "store_true",
        "default": False,
    },
    "out": {
        "help": "Parquet folder for the result; else all its rows are printed",
        "default": None,
    },
    "partitions": {
        "help": "number of partitions of the log",
        "type": int,
        "default": DEFAULT_PARTITIONS,
    },
    "quarantine": {"help": "table for what is set aside"},
    "remember-days": {
        "help": "ignore and forget files of a greater age",
        "type": int,
        "default": MAX_FILE_AGE_DAYS,
    },
    "requests": {"help": "Parquet folder of requests (request_id, received_at, body)"},
    "run-id": {
        "help": "name of this run; a retry under the same name adds nothing twice",
        "default": None,
    },
    "start": {
        "help": 'first offset in each partition, as in {"0": 120}',
        "type": offsets,
        "default": None,
    },
    "state": {"help": "table for the job's own state"},
    "table": {"help": "table to write or work on"},
    "target-mib": {
        "help": "target file size",
        "type": float,
        "default": TARGET_FILE_BYTES / 2**20,
    },
}
LAKE_OPTIONS = ("lake", "format")
LOG_OPTIONS = ("log", "log-options", "partitions")


class Command:
    """A CLI subcommand and its options. The first line of the handler's docstring is used as help text."""

    def __init__(
        self,
        name: str,
        run: Callable[[SparkSession, Namespace], None],
        *options: str,
        **defaults: object,
    ) -> None:
        self.name = name
        self.summary = inspect.getdoc(run).splitlines()[0]
        self._options = options
        self._defaults = {"run": run, **defaults}

    def describe(self, parser: ArgumentParser) -> None:
        """Add the command's options to its parser."""
        for name in self._options:
            parser.add_argument(
                f"--{name}", required="default" not in OPTIONS[name], **OPTIONS[name]
            )
        parser.set_defaults(**self._defaults)


def open_log_from_args(spark: SparkSession, args: Namespace) -> Log:
    """Open the log specified by the ``LOG_OPTIONS`` arguments."""
    return open_log(spark, args.log, args.log_options, args.partitions)


def read_lake_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read events from the lake specified by the ``LAKE_OPTIONS`` arguments."""
    return read_lake(spark, args.lake, args.format)


def get_batch_marker(args: Namespace) -> BatchMarker | None:
    """Return the batch marker that makes retries of a ``--run-id`` idempotent, or None if it is unset."""
    return BatchMarker(f"run {args.run_id}", 0) if args.run_id else None
