"""Live tables backed by streaming aggregations in Spark's state store.

Events arrive late and device clocks can be years off, so no watermark is used: every event is counted,
whenever it arrives. Tables are partitioned by ``window_date``, and each batch rewrites the partitions it changes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions import clock
from playlake.operators import traffic
from playlake.operators.event_time import filter_timestamped_events
from playlake.operators.parsing import parse_events
from playlake.sources.log import Log
from playlake.sources.table import get_or_create_table
from playlake.sources.upserts import upsert
from playlake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stateful_query


def start_ingest_rounds(
    requests: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain total, accepted and rejected request counts per two-second window.

    State grows by 43,200 rows per day, regardless of request volume.
    """
    return _start_window_upserts(
        traffic.ingest_rounds(requests),
        ["round_start"],
        table_path,
        checkpoint,
        trigger,
    )


def start_player_windows(
    log: Log, table_path: str, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Maintain each player's event count, total rings and best score per one-minute event-time window."""
    aggregates = (
        filter_timestamped_events(parse_events(log.stream()))
        .groupBy(
            "player_id", F.window("event_time", "1 minute").start.alias("window_start")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.sum("rings_collected").alias("total_rings"),
            F.max("current_score").alias("best_score"),
        )
    )
    return _start_window_upserts(
        aggregates, ["window_start", "player_id"], table_path, checkpoint, trigger
    )


def _start_window_upserts(
    aggregates: DataFrame,
    keys: list[str],
    table_path: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert windowed aggregates into a date-partitioned table. ``keys[0]`` must be the window start column."""
    dated_aggregates = aggregates.withColumn("window_date", clock.utc_date(keys[0]))
    table = get_or_create_table(
        dated_aggregates, table_path, partition_by="window_date"
    )
    return start_stateful_query(
        dated_aggregates, table, checkpoint, trigger, write=partial(upsert, keys=keys)
    )
