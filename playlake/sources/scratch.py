"""Scratch storage that survives executor loss, in temporary directories under ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playlake.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PREFIX = "playlake"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_workspace(spark: SparkSession) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    parent = get_shared_folder(spark)
    return Storage(spark, parent).folder_until_exit(parent, _PREFIX)


def new_scratch_table_path(spark: SparkSession) -> str:
    """Return a path for a new table that is deleted when the application exits."""
    return f"{create_workspace(spark)}/table"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet once, so later scans read only the columns they need."""
    return _round_trip_parquet(rows, create_workspace(rows.sparkSession))


@contextmanager
def brief_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so they do not accumulate across batches."""
    parent = get_shared_folder(rows.sparkSession)
    with Storage(rows.sparkSession, parent).folder_for_block(parent, _PREFIX) as folder:
        yield _round_trip_parquet(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Partitions cached on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _round_trip_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
