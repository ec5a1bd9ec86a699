"""Directory-based tables of plain data files that any engine can read directly, committed one batch at a time.

The table directory contains only the current data files. A sibling ``<path>.work`` directory holds staged
writes, retired files, and two metadata files for the layout and write progress. A write is committed once
the progress file references its staged files; if the job fails before they are all published, the next
write completes the move. Only one application may write to a table at a time.
"""

import json
import threading
from collections.abc import Callable, Collection, Mapping
from functools import cache, cached_property
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.session import default_settings
from playlake.sources.enforcement import (
    conform_to_schema,
    validate_not_null,
    get_nullable_required_columns,
)
from playlake.sources.publishing import StagedMove, publish
from playlake.sources.storage import Storage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Unlike Spark's default encoding, this one has statistics for data skipping and is portable across engines.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Metadata to commit with a write, or a function that computes it from the written rows.
CommitMetadata = Mapping[str, Any] | Callable[[DataFrame], Mapping[str, Any]]


class WriteConflictError(RuntimeError):
    """Another job modified the table concurrently. Nothing was written, so the job is safe to retry."""


class BatchMarker(NamedTuple):
    """Idempotency key for one writer's batch. A table commits each batch once, even if it is retried."""

    writer: str
    batch_id: int


class TableLayout(NamedTuple):
    """A table's schema and partitioning. A ``taken_over`` table may still have external writers."""

    schema_json: dict
    file_format: str = "parquet"
    partition_by: str | None = None
    append_only: bool = False
    taken_over: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)


class TableProgress(NamedTuple):
    """A table's commit count, last batch ID per writer, and commit metadata (``notes``)."""

    writes: int
    last_batches: dict[str, int]
    notes: dict[str, Any]

    def holds(self, mark: BatchMarker | None) -> bool:
        return (
            mark is not None and self.last_batches.get(mark.writer, -1) >= mark.batch_id
        )


class Table:
    """The table at ``path``. A *part* is a partition directory, such as ``event_date=2026-03-05``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._work = f"{self.path}.work"
        self.retired_path = f"{self._work}/retired"
        self._storage = Storage(spark, path)

    def exists(self) -> bool:
        return self._storage.exists(f"{self._work}/layout.json")

    def is_new(self) -> bool:
        """Return whether the table has no commits or data files, so lookups can be skipped. Writer only."""
        return not self.resume().writes and not self._storage.visible_names(self.path)

    def create(
        self,
        schema: StructType | str,
        *,
        partition_by: str | None = None,
        file_format: str = "parquet",
        append_only: bool = False,
    ) -> Self:
        """Create an empty table if it does not exist.

        ``partition_by`` is a date or numeric partition column. A table used as a streaming file source
        must be ``append_only``, because streams would treat rewritten files as new data.
        """
        if not self.exists():
            if names := self._storage.visible_names(self.path):
                raise FileExistsError(
                    f"{self.path} holds files already, such as {names[0]}"
                )
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._begin(
                TableLayout(schema.jsonValue(), file_format, partition_by, append_only)
            )
        return self

    def take_over(self) -> Self:
        """Register the Parquet files at the path as a table, if needed, without modifying them.

        The schema is inferred on every call, because the external writer may have added columns.
        """
        self.resume()
        if self.exists() and not self.layout.taken_over:
            return self
        if not (names := self._storage.visible_names(self.path)):
            raise FileNotFoundError(f"there is no table at {self.path}")
        partition_col, separator, _ = names[0].partition("=")
        is_nested = separator and "=" in "".join(
            self._storage.visible_names(f"{self.path}/{names[0]}")
        )
        if is_nested or any(
            self._storage.exists(f"{self.path}/{log}")
            for log in ("_spark_metadata", "_delta_log")
        ):
            raise FileExistsError(
                f"{self.path} has its own list of files or several levels of folders"
            )
        # Read partition values as strings so they round-trip to the same directory names.
        with default_settings(
            self.spark,
            {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"},
        ):
            schema = self.spark.read.parquet(self.path, mergeSchema=True).schema
        self._begin(
            TableLayout(
                schema.jsonValue(),
                partition_by=partition_col if separator else None,
                taken_over=True,
            )
        )
        return self

    @cached_property
    def layout(self) -> TableLayout:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return TableLayout(
            **json.loads(self._storage.read_text(f"{self._work}/layout.json"))
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current data files. If ``partitions`` is given, only those directories are listed."""
        if partitions is None:
            return self.read_paths([self.path])
        paths = list(
            filter(
                self._storage.exists,
                (f"{self.path}/{partition}" for partition in partitions),
            )
        )
        df = self.read_paths(paths)
        # Spark does not detect that a scan of zero files is empty and would still compute the other side of a join.
        return df if paths else df.limit(0)

    def read_paths(self, paths: list[str], base_path: str | None = None) -> DataFrame:
        """Read specific files or directories of the table."""
        # Without a unique option, Spark treats two listings of a directory as the same data.
        options = {
            "basePath": base_path or self.path,
            "lineSep": "\n",
            "listing": uuid4().hex,
        }
        df = self.spark.read.load(
            paths, self.layout.file_format, self.layout.schema, **options
        )
        return df.select(*(f"`{name}`" for name in self.layout.schema.names))

    def read_between_writes(self) -> DataFrame | None:
        """Return a consistent snapshot, or ``None`` if a concurrent commit was moving files."""
        state_before = self._saved()
        df = None if state_before[1] else self.read()
        return df if self._saved() == state_before else None

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` belong to."""
        partition_col = self.layout.partition_by
        values = rows.select(F.col(partition_col).cast("string")).distinct().collect()
        return sorted(
            f"{partition_col}={value or _NULL_PARTITION}" for (value,) in values
        )

    def resume(self) -> TableProgress:
        """Complete any interrupted commit and return the table's progress. Writer only."""
        with _get_table_lock(self.path):
            progress, pending_move = self._saved()
            if pending_move:
                publish(self._storage, self.path, pending_move)
                self._save(progress)
            return progress

    def append(
        self,
        rows: DataFrame,
        mark: BatchMarker | None = None,
        notes: CommitMetadata | None = None,
        based_on: TableProgress | None = None,
    ) -> None:
        """Append ``rows`` and save ``notes`` in one commit. Fails if there has been a write since ``based_on``."""
        self._write(self._arranged(rows), lambda _partitions: {}, mark, notes, based_on)

    def replace(
        self,
        rows: DataFrame,
        mark: BatchMarker | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(
            self._arranged(rows),
            lambda _partitions: {"": None},
            mark,
            notes,
            self._before_replacing(),
        )

    def replace_parts(
        self,
        rows: DataFrame,
        emptied: Collection[str] = (),
        mark: BatchMarker | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, drop any others listed in ``emptied``, and keep the rest."""

        def get_replaced_files(partitions: list[str]) -> dict[str, None]:
            return {
                name: None
                for name in (*partitions, *emptied)
                if self._storage.exists(f"{self.path}/{name}")
            }

        self._write(
            self._arranged(rows),
            get_replaced_files,
            mark,
            notes,
            self._before_replacing(),
        )

    def replace_files(
        self,
        files: dict[str, list[str] | None],
        rows: DataFrame,
        based_on: TableProgress,
    ) -> None:
        """Replace each partition's listed ``files`` (all of them if ``None``) with ``rows``, written as is."""
        self._before_replacing()
        self._write(rows, lambda _partitions: files, None, None, based_on)

    def annotate(self, notes: Mapping[str, Any]) -> None:
        """Update the commit metadata without writing data."""
        with _get_table_lock(self.path):
            progress = self.resume()
            self._save(progress._replace(notes=progress.notes | dict(notes)))

    def _before_replacing(self) -> TableProgress:
        if self.layout.append_only:
            raise ValueError(
                f"{self.path} is read as a stream, so its files cannot be replaced"
            )
        return self.resume()

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rows = conform_to_schema(rows, self.layout.schema)
        if self.layout.partition_by and not self.layout.append_only:
            # Rebalance so a small partition gets one file and a large one is split across tasks.
            return rows.hint("rebalance", F.col(self.layout.partition_by))
        return rows

    def _write(
        self,
        rows: DataFrame,
        get_replaced_files: Callable[[list[str]], dict],
        mark: BatchMarker | None,
        notes: CommitMetadata | None,
        based_on: TableProgress | None,
    ) -> None:
        if self.resume().holds(mark):
            return
        with self._storage.folder_for_block(self._work, "staged") as staging_dir:
            layout = self.layout
            with default_settings(rows.sparkSession, _WRITE_SETTINGS):
                rows.write.save(
                    staging_dir,
                    layout.file_format,
                    mode="append",
                    partitionBy=layout.partition_by,
                )
            if required_cols := get_nullable_required_columns(rows, layout.schema):
                validate_not_null(
                    self.read_paths([staging_dir], staging_dir), required_cols
                )
            notes = (
                notes(self.read_paths([staging_dir], staging_dir))
                if callable(notes)
                else notes
            )
            replaced_files = get_replaced_files(
                self._storage.visible_names(staging_dir) if layout.partition_by else []
            )
            with _get_table_lock(self.path):
                progress = self.resume()
                if based_on and progress.writes != based_on.writes:
                    raise WriteConflictError(
                        f"another job has written to {self.path} meanwhile"
                    )
                last_batches = progress.last_batches | dict([mark] if mark else [])
                self._commit(
                    staging_dir,
                    replaced_files,
                    TableProgress(
                        progress.writes + 1,
                        last_batches,
                        progress.notes | (notes or {}),
                    ),
                )

    def _commit(
        self, staging_dir: str, replaced_files: dict, progress: TableProgress
    ) -> None:
        with self._storage.folder_until_done(self._work, "moving") as commit_dir:
            move = StagedMove(
                f"{commit_dir}/files",
                f"{self.retired_path}/{progress.writes:010d}",
                replaced_files,
            )
            self._storage.move(staging_dir, move.staged)
            self._save(progress, move)
            publish(self._storage, self.path, move)
            self._save(progress)

    def _begin(self, layout: TableLayout) -> None:
        self._storage.make_folder(self.path)
        self._storage.write_text(
            f"{self._work}/layout.json", json.dumps(layout._asdict())
        )
        self.layout = layout

    def _saved(self) -> tuple[TableProgress, StagedMove | None]:
        if not self._storage.exists(path := f"{self._work}/progress.json"):
            return TableProgress(0, {}, {}), None
        state = json.loads(self._storage.read_text(path))
        pending_move = state.pop("unfinished")
        return TableProgress(**state), pending_move and StagedMove(**pending_move)

    def _save(
        self, progress: TableProgress, pending_move: StagedMove | None = None
    ) -> None:
        state = progress._asdict() | {
            "unfinished": pending_move and pending_move._asdict()
        }
        self._storage.write_text(f"{self._work}/progress.json", json.dumps(state))


def get_or_create_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> Table:
    """Return the table at ``path``, creating it from the batch or streaming DataFrame's schema if needed."""
    return Table(rows.sparkSession, path).create(
        rows.schema.toNullable(), partition_by=partition_by
    )


def write_new_table(rows: DataFrame, path: str) -> Table:
    """Write ``rows`` to a new table. Raises ``FileExistsError`` if the path has already been written to."""
    table = get_or_create_table(rows, path)
    if table.resume().writes:
        raise FileExistsError(f"there is a table at {path} already")
    table.append(rows)
    return table


@cache
def _get_table_lock(_path: str) -> threading.RLock:
    """Return the per-table lock shared by an application's threads, such as its streaming queries."""
    return threading.RLock()
