"""Tests for table writes: atomicity, idempotency and schema enforcement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from playlake.functions.frames import create_small_dataframe
from playlake.jobs.compaction import compact
from playlake.schema import JSON_NAMES
from playlake.sources.enforcement import SchemaMismatchError
from playlake.sources.files import get_or_create_line_table
from playlake.sources.lake import get_or_create_lake_table, read_lake
from playlake.sources.storage import Storage
from playlake.sources.table import (
    BatchMarker,
    Table,
    WriteConflictError,
    write_new_table,
)
from playlake.sources.upserts import upsert
from tests.support.build import append_parquet_file, make_dataframe, lake_row
from tests.support.compare import read_with_spark_and_duckdb, to_multiset

ROWS = [
    lake_row(),
    lake_row(),
    lake_row("", None, zone=None, rings=None, score=2**31 - 1),
]


@pytest.fixture
def events(spark):
    return make_dataframe(spark, "lake_events", ROWS)


@pytest.fixture
def lake(spark, tmp_path):
    return get_or_create_lake_table(spark, str(tmp_path / "a lake, with odd name"))


def test_new_table_is_empty(lake):
    assert lake.read().collect() == []


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_create_rejects_path_with_unmanaged_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        get_or_create_lake_table(
            spark, append_parquet_file(tmp_path, "lake_events", ROWS)
        )


def test_write_new_table_rejects_path_with_existing_rows(events, tmp_path):
    table = write_new_table(events, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_new_table(events, str(tmp_path))
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_read_snapshot_excludes_later_appends(lake, events):
    lake.append(events)
    snapshot_df = lake.read()
    lake.append(events)
    assert to_multiset(snapshot_df) == to_multiset(ROWS)
    assert to_multiset(lake.read()) == to_multiset(ROWS * 2)


def test_append_with_batch_marker_is_idempotent_across_compaction(lake, events):
    for marker in [BatchMarker("one", 0), BatchMarker("one", 0), BatchMarker("two", 0)]:
        lake.append(events, marker)
    compact(lake)
    lake.append(events, BatchMarker("one", 0))
    assert to_multiset(lake.read()) == to_multiset(ROWS * 2)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table")).create("id BIGINT")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 1_000, 1, 4).filter(
                "IF(id = 999, raise_error('lost'), true)"
            )
        )
    assert table.read().count() == 0
    assert list(tmp_path.rglob("*.parquet")) == []


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = Table(spark, str(tmp_path)).create("id BIGINT")
    table.append(
        spark.range(0, 100_000, 1, 4).mapInArrow(fail_on_first_attempt, "id BIGINT")
    )
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        100_000,
        100_000,
    )


def test_compaction_rejects_streaming_source_table(spark, tmp_path):
    archive = get_or_create_line_table(spark, str(tmp_path))
    archive.append(spark.range(0, 4, 1, 4).selectExpr("string(id) AS line_text"))
    with pytest.raises(ValueError, match="read as a stream"):
        compact(archive)
    assert len(archive.read().inputFiles()) == 4


def test_concurrent_appends_all_commit(spark, tmp_path):
    Table(spark, str(tmp_path)).create("id BIGINT")
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda n: Table(spark, str(tmp_path)).append(spark.range(n, n + 1)),
                range(12),
            )
        )
    assert Table(spark, str(tmp_path)).resume().writes == 12
    assert read_with_spark_and_duckdb(spark, str(tmp_path)) == to_multiset(
        (row_id,) for row_id in range(12)
    )


def test_append_does_not_list_table_directory_or_grow_metadata(
    lake, events, monkeypatch
):
    listed_paths = []
    original_visible_names = Storage.visible_names
    monkeypatch.setattr(
        Storage,
        "visible_names",
        lambda *args: listed_paths.append(args[1]) or original_visible_names(*args),
    )
    metadata_sizes = []
    for batch_id in range(3):
        lake.append(events, BatchMarker("writer", batch_id))
        metadata_sizes.append(
            {
                path.name: path.stat().st_size
                for path in Path(f"{lake.path}.work").iterdir()
            }
        )
    assert lake.path not in listed_paths
    assert metadata_sizes[0] == metadata_sizes[-1]


@pytest.mark.parametrize("job", ["append", "replace_parts", "compact"])
def test_write_recovers_from_failure_at_any_file_move(
    spark, tmp_path, monkeypatch, job
):
    schema = "part INT, text STRING"
    original_move = Storage.move
    large_row = (1, "".join(map(str, range(3_000))))
    existing_rows = [large_row, (1, "a"), (1, "b"), (2, "c"), (2, "d")]
    new_rows = [(1, "e"), (3, "f")]
    expected = {
        "append": existing_rows + new_rows,
        "replace_parts": existing_rows[3:] + new_rows,
        "compact": existing_rows,
    }[job]

    def run_job(table: Table) -> None:
        if job == "compact":
            compact(table, target_file_bytes=8_000)
        else:
            getattr(table, job)(
                create_small_dataframe(spark, new_rows, schema),
                mark=BatchMarker("writer", 0),
            )

    for failing_move_index in count():
        table = Table(spark, str(tmp_path / str(failing_move_index))).create(
            schema, partition_by="part"
        )
        for file_index, (partition, text) in enumerate(existing_rows):
            Path(table.path, f"part={partition}").mkdir(exist_ok=True)
            pq.write_table(
                pa.table({"text": [text]}),
                f"{table.path}/part={partition}/{file_index}.parquet",
            )
        moves = iter([original_move] * failing_move_index)
        with monkeypatch.context() as patch, suppress(StopIteration):
            patch.setattr(
                Storage, "move", lambda *args, moves=moves: next(moves)(*args)
            )
            run_job(table)
            break
        run_job(table)
        assert read_with_spark_and_duckdb(
            spark, table.path, "part", "text"
        ) == to_multiset(expected)
    assert failing_move_index > 2
    assert read_with_spark_and_duckdb(spark, table.path, "part", "text") == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("columns", "named_column"),
    [
        (["*", "1 AS level"], "level"),
        (
            [
                "* EXCEPT (current_score)",
                "CAST(current_score AS BIGINT) AS current_score",
            ],
            "current_score",
        ),
        (["* EXCEPT (event_type)"], "event_type"),
        (["* EXCEPT (player_id)", "nullif(player_id, '') AS player_id"], "player_id"),
    ],
)
def test_schema_mismatch_rejects_entire_batch(lake, events, columns, named_column):
    lake.append(events)
    state_before = lake.resume()
    with pytest.raises(SchemaMismatchError, match=named_column):
        lake.append(events.selectExpr(*columns))
    assert lake.resume() == state_before
    assert to_multiset(lake.read()) == to_multiset(ROWS)


def test_append_resolves_columns_by_name_and_allows_missing_optional_columns(
    lake, events
):
    lake.append(events.select(*reversed(events.columns)).drop("zone_name"))
    assert to_multiset(lake.read()) == to_multiset(
        (*row[:4], None, *row[5:]) for row in ROWS
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "part INT, k STRING, v INT"
    table = Table(spark, str(tmp_path)).create(schema, partition_by="part")
    upsert(
        table,
        create_small_dataframe(spark, [(1, "a", 1), (1, None, 1), (2, "b", 1)], schema),
        keys=["k"],
    )
    unaffected_files = table.read(["part=2"]).inputFiles()
    upsert(
        table,
        create_small_dataframe(spark, [(1, None, 2), (3, "c", 2)], schema),
        keys=["k"],
    )
    rows = read_with_spark_and_duckdb(spark, table.path, "k", "v")
    assert rows == to_multiset([("a", 1), (None, 2), ("b", 1), ("c", 2)])
    assert table.read(["part=2"]).inputFiles() == unaffected_files


def test_rewrite_conflicts_with_concurrent_append(lake, events):
    lake.append(events)
    base_state = lake.resume()
    snapshot_df = lake.read()
    lake.append(events)
    with pytest.raises(WriteConflictError, match="another job"):
        lake.replace_files({"": None}, snapshot_df, base_state)
    assert to_multiset(lake.read()) == to_multiset(ROWS * 2)


def test_append_based_on_stale_metadata_raises_conflict(lake, events):
    base_state = lake.resume()
    lake.append(events, notes={"next": 3}, based_on=base_state)
    with pytest.raises(WriteConflictError):
        lake.append(events, notes={"next": 3}, based_on=base_state)
    assert to_multiset(lake.read()) == to_multiset(ROWS)


def test_date_partitions_are_overwritten_independently(spark, tmp_path):
    monday = date(2026, 3, 2)
    tuesday = date(2026, 3, 3)
    schema = "day DATE, v INT"
    table = Table(spark, str(tmp_path)).create(schema, partition_by="day")
    table.append(
        create_small_dataframe(spark, [(monday, 1), (tuesday, 1), (None, 1)], schema)
    )
    table.replace_parts(
        create_small_dataframe(spark, [(tuesday, 2)], schema),
        table.parts_of(table.read().filter("day IS NULL")),
    )
    assert read_with_spark_and_duckdb(spark, table.path, "day", "v") == to_multiset(
        [(monday, 1), (tuesday, 2)]
    )


def test_compacted_table_is_directly_readable_by_other_engines(spark, lake, events):
    lake.append(events)
    lake.append(events)
    assert (
        compact(lake).files_after == len(list(Path(lake.path).rglob("*.parquet"))) == 1
    )
    assert read_with_spark_and_duckdb(spark, lake.path) == to_multiset(ROWS * 2)
    assert to_multiset(
        spark.read.parquet(lake.retired_path, recursiveFileLookup=True)
    ) == to_multiset(ROWS * 2)


def test_reads_external_lake_with_json_field_names(spark, events, tmp_path):
    events.toDF(*JSON_NAMES).write.orc(str(tmp_path / "lake"))
    lake_df = read_lake(spark, str(tmp_path / "lake"), "orc")
    assert (lake_df.columns, to_multiset(lake_df)) == (
        events.columns,
        to_multiset(ROWS),
    )
