"""Reconciliation between the edge, the log and the lake to find lost, duplicated or delayed events.

The two sources are unioned and counted in one aggregation instead of being joined. This makes the comparison
null-safe, and partial aggregation collapses an event's duplicates to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock
from playlake.functions.ordering import OrderedFrame, highest
from playlake.operators.event_time import with_event_time
from playlake.operators.parsing import parse_events
from playlake.operators.validation import extract_accepted_fields
from playlake.schema import DELIVERY_KEY, LAKE_COLUMNS, REQUIRED_AT_EDGE
from playlake.sources.scratch import materialize

# Maximum expected delay between accepting a request and its event reaching the log.
DELIVERY_TIMEOUT_SECONDS = clock.MINUTE


def reconcile_edge_with_log(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return events that were accepted but ``lost``, were ``repeated`` in the log, or ``bypassed`` the edge."""
    accepted = F.col("accepted_count")
    logged = F.col("logged_count")
    counts = _count_keys_by_source(
        DELIVERY_KEY,
        accepted_count=extract_accepted_fields(requests, REQUIRED_AT_EDGE),
        logged_count=parse_events(records),
    )
    mismatch_type = (
        F.when(accepted == 0, "bypassed")
        .when(logged < accepted, "lost")
        .otherwise("repeated")
    )
    return counts.filter(accepted != logged).withColumn("finding", mismatch_type)


def reconcile_log_with_lake(records: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each distinct event in ``records`` with its ``log_count`` and ``lake_count``.

    The lake retains much more history than the log, so it is filtered to the log's dates before the shuffle.
    """
    log_events = materialize(with_event_time(parse_events(records)).drop("event_time"))
    # The broadcast size is bounded: there are fewer than four million dates with a four-digit year.
    log_dates = F.broadcast(
        log_events.select(F.col("event_date").alias("log_date")).distinct()
    )
    lake_events = with_event_time(lake).join(
        log_dates, F.expr("event_date <=> log_date"), "left_semi"
    )
    return _count_keys_by_source(
        LAKE_COLUMNS, log_count=log_events, lake_count=lake_events
    ).filter("log_count > 0")


def build_delivery_observations(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return when each event was observed at the edge and in the log (null ``request_id``). Supports streaming."""
    accepted = extract_accepted_fields(requests, REQUIRED_AT_EDGE).withColumnRenamed(
        "received_at", "seen_at"
    )
    logged = parse_events(records, keep=["logged_at"]).withColumnRenamed(
        "logged_at", "seen_at"
    )
    return accepted.unionByName(
        logged.select(*DELIVERY_KEY, "seen_at"), allowMissingColumns=True
    )


def match_deliveries(
    observations: DataFrame, timeout_seconds: int = DELIVERY_TIMEOUT_SECONDS
) -> DataFrame:
    """Find the first time each request's event was logged within the timeout.

    ``observations`` is the materialized output of ``build_delivery_observations``. In descending time order,
    the closest preceding log record is the first one logged after the request. This avoids a many-to-many
    join between requests and records, no matter how often an event was sent.
    """
    with_sort_key = observations.select(
        *DELIVERY_KEY, (-F.unix_micros("seen_at")).alias("countdown"), "request_id"
    )
    ordered = OrderedFrame.by(with_sort_key, DELIVERY_KEY, ["countdown", "request_id"])
    received_at, logged_at = (
        F.timestamp_micros(F.negative(name)) for name in ("countdown", "next_logged")
    )
    first_logged_at = F.when(
        logged_at <= clock.add_seconds(received_at, timeout_seconds), logged_at
    )
    return (
        ordered.before(
            next_logged=highest(F.when(F.isnull("request_id"), F.col("countdown")))
        )
        .rows.filter(F.isnotnull("request_id"))
        .select(
            "request_id",
            first_logged_at.isNotNull().alias("delivered"),
            first_logged_at.alias("first_logged_at"),
            clock.utc_date(received_at).alias("received_date"),
        )
    )


def _count_keys_by_source(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Count rows per key in exactly two sources, naming each count column after its keyword argument."""
    left, right = (
        df.select(*keys, F.lit(index).alias("side"))
        for index, df in enumerate(sources.values())
    )
    count_aggs = [
        F.count_if(F.col("side") == index).alias(name)
        for index, name in enumerate(sources)
    ]
    return left.unionByName(right).groupBy(*keys).agg(*count_aggs)
