"""Compacts the small files produced by streaming writes into fewer, larger files."""

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.reports import measure_aggregates
from playlake.sources.lake import EVENT_DATE
from playlake.sources.table import Table

TARGET_FILE_BYTES = 128 * 2**20


class CompactionResult(NamedTuple):
    """File statistics before and after a compaction."""

    files_before: int
    files_after: int
    bytes_before: int


def compact(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the small files of a table or plain Parquet directory into files of roughly the target size.

    Files of at least half the target size are skipped, as are partitions with only one small file, so the cost
    scales with the data added since the last run. A directory never exposes old and new files together;
    replaced files are moved to a location next to the table.
    """
    state = table.take_over().resume()
    is_small = F.col("length") < target_file_bytes / 2
    partition_stats = (
        list_data_files(table)
        .groupBy("part")
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.collect_list(F.when(is_small, F.col("name"))).alias("small"),
            F.sum(F.when(is_small, F.col("length"))).alias("small_bytes"),
        )
        .collect()
    )
    files_before = files_after = sum(row.files for row in partition_stats)
    if fragmented := [row for row in partition_stats if len(row.small) > 1]:
        to_replace = {
            row.part: row.small if len(row.small) < row.files else None
            for row in fragmented
        }
        paths = [
            f"{table.path}/{partition}/{name}"
            for partition, names in to_replace.items()
            for name in names or [""]
        ]
        target_counts = {
            row.part: math.ceil(row.small_bytes / target_file_bytes)
            for row in fragmented
        }
        table.replace_files(
            to_replace,
            _repartition_by_output_file(table.read_paths(paths), target_counts),
            state,
        )
        files_after = list_data_files(table).count()
    return CompactionResult(
        files_before, files_after, sum(row.bytes for row in partition_stats)
    )


def list_data_files(table: Table) -> DataFrame:
    """List the partition (``part``), ``name`` and ``length`` of each data file without opening it."""
    files = table.spark.read.load(table.path, "binaryFile", recursiveFileLookup=True)
    partition = _folder_name(F.col("path")) if table.layout.partition_by else F.lit("")
    return files.select(
        partition.alias("part"),
        F.substring_index("path", "/", -1).alias("name"),
        "length",
    )


def summarize_date_partitions(lake: Table) -> DataFrame:
    """Return the report measures, ``file_count`` and ``byte_count`` for each day of a date-partitioned lake."""
    day = F.substring_index("part", "=", -1)
    files = list_data_files(lake).groupBy(
        F.when(~day.startswith("_"), day).alias("day")
    )
    files = files.agg(
        F.count("*").alias("file_count"), F.sum("length").alias("byte_count")
    )
    daily_measures = lake.read().groupBy(EVENT_DATE).agg(*measure_aggregates())
    return daily_measures.join(
        files, F.col(EVENT_DATE).cast("string").eqNullSafe(F.col("day"))
    ).drop("day")


def _repartition_by_output_file(
    df: DataFrame, files_per_partition: dict[str, int]
) -> DataFrame:
    """Repartition ``df`` so that each task writes one output file."""
    total_files = sum(files_per_partition.values())
    if len(files_per_partition) == 1:
        return df.coalesce(total_files)
    partition = _folder_name(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    )
    position = F.array_position(F.lit(list(files_per_partition)), partition).cast("int")
    counts = list(files_per_partition.values())
    first_task, num_tasks = (
        F.element_at(F.lit(values), position)
        for values in ([0, *accumulate(counts)], counts)
    )
    task_id = first_task + F.pmod(
        F.hash("_metadata.file_path", "_metadata.row_index"), num_tasks
    )
    return (
        df.withColumn("_task", task_id)
        .repartitionById(total_files, "_task")
        .drop("_task")
    )


def _folder_name(file_path: Column) -> Column:
    return F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
