"""Throughput metrics for the ingest service and its buffer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.columns import earliest_at_max
from playlake.operators.validation import validate_requests

# Clients send an event every two seconds, and the buffer is drained every ten.
SEND_SECONDS = 2
DRAIN_SECONDS = 10


def ingest_rounds(requests: DataFrame, window_seconds: int = SEND_SECONDS) -> DataFrame:
    """Compute total, accepted and rejected request counts and the rate per tumbling window. Supports streaming."""
    request_count = F.col("request_count")
    return (
        validate_requests(requests)
        .groupBy(F.window("received_at", f"{window_seconds} seconds"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("accepted").alias("accepted_count"),
        )
        .select(
            F.col("window.start").alias("round_start"),
            request_count,
            "accepted_count",
            (request_count - F.col("accepted_count")).alias("rejected_count"),
            (request_count / window_seconds).alias("requests_per_second"),
        )
    )


def compute_peak_rates(
    requests: DataFrame, window_seconds: int = clock.MINUTE
) -> DataFrame:
    """Find each UTC day's busiest sliding window of ``window_seconds``, which may extend past midnight.

    Requests are pre-aggregated per second, and each day's first seconds are replicated into the previous
    day's window partition, so no partition holds much more than one day of per-second counts.
    """
    lookahead = window_seconds - 1
    request_date = clock.utc_date(F.timestamp_seconds("second_no"))
    earliest_start_date = clock.utc_date(
        F.timestamp_seconds(F.col("second_no") - lookahead)
    )
    window_spec = (
        Window.partitionBy("received_date")
        .orderBy("second_no")
        .rangeBetween(Window.currentRow, lookahead)
    )
    return (
        requests.groupBy(F.unix_seconds("received_at").alias("second_no"))
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "received_date", F.explode(F.sequence(earliest_start_date, request_date))
        )
        .withColumn("load", F.sum("requests").over(window_spec))
        .filter(F.col("received_date") == request_date)
        .groupBy("received_date")
        .agg(
            F.sum("requests").alias("request_count"),
            F.timestamp_seconds(earliest_at_max("second_no", "load")).alias(
                "peak_start"
            ),
            F.max("load").alias("peak_requests"),
            (F.max("load") / window_seconds).alias("peak_per_second"),
        )
    )


def drain_volume_aggregates() -> list[Column]:
    """Return aggregate expressions for the buffer entries' count and total byte size as archive lines."""
    line_bytes = F.octet_length("entry_text").cast("bigint") + 1
    return [F.count("*").alias("event_count"), F.sum(line_bytes).alias("byte_count")]


def summarize_drain_cycles(
    entries: DataFrame, cycle_seconds: int = DRAIN_SECONDS
) -> DataFrame:
    """Count the events and bytes (including newlines) written to the archive per drain cycle."""
    return (
        entries.groupBy(
            clock.period_start("pushed_at", cycle_seconds).alias("cycle_start")
        )
        .agg(*drain_volume_aggregates())
        .withColumn(
            "kilobytes",
            (F.col("byte_count").cast("decimal(20, 0)") / 1024).cast("decimal(18, 1)"),
        )
    )
