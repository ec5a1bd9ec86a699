"""Tests for the log and buffer streaming routes: concurrent stages, failure handling and checkpoint recovery."""

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playlake.plans.edge import queries
from playlake.sources.files import read_lines
from playlake.sources.lake import get_or_create_lake_table, read_lake
from playlake.streaming import ingest, routes
from playlake.streaming.runner import (
    DEFAULT_TRIGGER,
    run_available_now,
    processing_time_trigger,
    run_until_stopped,
    start_batches,
)
from tests.support import rules
from tests.support.build import lake_row, payload, read_rows
from tests.support.compare import to_multiset
from tests.support.site import wait_until


def test_stage_failure_stops_other_stages(spark, site):
    site.append(payload())
    healthy_stage = partial(
        ingest.start_raw_copy, site.log, site / "raw", site / "raw checkpoint"
    )
    failing_stage = partial(
        start_batches, site.log.stream(), lambda *_: 1 / 0, site / "checkpoint"
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        run_until_stopped(
            [healthy_stage, failing_stage], DEFAULT_TRIGGER, threading.Event()
        )
    assert spark.streams.active == []


def test_log_route_runs_stages_concurrently_and_resumes_from_checkpoint(spark, site):
    requests = site.receive(
        payload("a", ringsCollected=1.0), payload("x", ringsCollected=-1)
    )
    stop_event = threading.Event()
    stages = routes.log_route(requests, site.log, site / "lake", site / "checkpoints")
    get_or_create_lake_table(spark, site / "lake")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_until_stopped, stages, processing_time_trigger(0.2), stop_event
        )
        try:
            wait_until(lambda: site.players_in("lake"))
            site.receive(payload("b"))
        finally:
            stop_event.set()
        future.result()
    assert site.players_in("lake") == ["a", "b"]
    site.receive(payload("a"))
    run_available_now(*stages)
    assert to_multiset(read_lake(spark, site / "lake")) == to_multiset(
        map(lake_row, "aab")
    )


def test_buffer_route_resumes_from_checkpoint(spark, site):
    for player_id in "ab":
        requests = site.receive(payload(player_id), None)
        run_available_now(
            *routes.buffer_route(
                requests, site / "buffer", site / "archive", site / "checkpoints"
            )
        )
    assert to_multiset(read_lines(spark, site / "archive")) == to_multiset(
        [(payload("a"),), (payload("b"),)]
    )


def test_all_accepted_requests_are_archived(spark, awkward_dir):
    def summarize_event(json_text: str) -> tuple:
        event = rules.only_object(json_text)
        counters = (event.get("ringsCollected"), event.get("currentScore"))
        return (
            event["playerId"],
            event["timestamp"],
            event["eventType"],
            len(event),
            *counters,
        )

    request_bodies = [row["body"] for row in read_rows(awkward_dir, "edge_requests")]
    archived_rows = queries.requests_to_archive(spark, awkward_dir).collect()
    assert all(row[:4] == summarize_event(row.line_text)[:4] for row in archived_rows)
    assert to_multiset(
        summarize_event(row.line_text) for row in archived_rows
    ) == to_multiset(
        summarize_event(body)
        for body in request_bodies
        if not rules.get_rejection_reasons(body)
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_lenient_routes_forward_coerced_events(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for body in (row["body"] for row in read_rows(data_dir, "edge_requests")):
        if event := rules.parse_coerced_row(body):
            int32_event = [
                None if isinstance(value, int) and value >= 2**31 else value
                for value in event
            ]
            expected += [
                ("lake", *int32_event, 0),
                ("archive", *event, len(rules.get_unknown_fields(body))),
            ]
    assert to_multiset(queries.lenient_ingest_routes(spark, data_dir)) == to_multiset(
        expected
    )
