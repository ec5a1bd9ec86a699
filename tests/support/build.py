"""Builders for small test inputs. All players and payloads are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playlake.sources.dataset import TABLE_SCHEMAS

NOON = datetime(2026, 3, 5, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def format_timestamp(seconds: float) -> str:
    return at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def lake_row(
    player: str = "ann",
    time: float | str | None = 0,
    *,
    character: str | None = "Fox",
    zone: str | None = "Hill",
    rings: int | None = 1,
    score: int | None = 10,
    kind: str = "RING_COLLECTION",
) -> tuple:
    timestamp = format_timestamp(time) if isinstance(time, int | float) else time
    return (player, timestamp, "Dash", character, zone, rings, score, kind)


def payload(player: object = "ann", time: float = 0, **fields: object) -> str:
    event = {
        "playerId": player,
        "timestamp": format_timestamp(time),
        "gameTitle": "Dash",
        "character": "Fox",
        "zone": "Hill",
        "ringsCollected": 1,
        "currentScore": 10,
        "eventType": "RING_COLLECTION",
    }
    return json.dumps(event | fields, separators=(",", ":"), ensure_ascii=False)


def log_record(
    offset: int, value: str | bytes | None, *, partition: int = 0, time: float = 0
) -> tuple:
    value_bytes = value.encode() if isinstance(value, str) else value
    return (offset, partition, "game-events", at(time), b"ann", value_bytes)


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name].toNullable())
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_requests_df(spark: SparkSession, bodies: Sequence[str | None]) -> DataFrame:
    return make_dataframe(
        spark,
        "edge_requests",
        [(index, at(index), body) for index, body in enumerate(bodies)],
    )


def append_parquet_file(folder: Path, table_name: str, rows: Sequence[tuple]) -> str:
    """Atomically add a Parquet file with the given table's schema to ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{uuid4().hex}"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(folder / f"{uuid4().hex}.parquet")
    return str(folder)


def write_dataset(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as a directory of three Parquet files. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        for part in range(3):
            append_parquet_file(
                folder / f"{table_name}.parquet",
                table_name,
                tables.get(table_name, [])[part::3],
            )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
